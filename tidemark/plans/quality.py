"""The declared data-quality suite over silver, gold and mart tables.

Fifty-six checks: 10 unique, 27 not-null, 5 relationship and 10 accepted-value
declarations, plus four table tests (duplicate current customers, negative
balances, non-positive amounts, orphan accounts).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.checks import (
    check_accepted_values, check_not_null, check_relationships, check_unique,
)
from tidemark.plans import gold

# Columns declared unique, per table.
UNIQUE = [
    ("stg_customers", "customer_id"), ("stg_accounts", "account_id"),
    ("stg_transactions", "transaction_id"), ("dim_customers", "customer_sk"),
    ("dim_accounts", "account_sk"), ("fact_transactions", "transaction_sk"),
    ("fact_transactions", "transaction_id"), ("customer_summary", "customer_id"),
    ("account_summary", "account_id"), ("fraud_monitoring", "transaction_id"),
]

# Columns declared required, per table.
NOT_NULL = [
    ("stg_customers", ["customer_id", "first_name", "last_name", "email"]),
    ("stg_accounts", ["account_id", "customer_id"]),
    ("stg_transactions", ["transaction_id", "account_id"]),
    ("dim_customers", ["customer_sk", "customer_id", "email"]),
    ("dim_accounts", ["account_sk", "account_id", "is_current"]),
    ("fact_transactions", ["transaction_sk", "transaction_id", "account_sk", "customer_id", "amount"]),
    ("customer_summary", ["customer_id", "total_accounts", "current_total_balance", "total_transactions"]),
    ("account_summary", ["account_id", "customer_id", "balance"]),
    ("fraud_monitoring", ["transaction_id"]),
]

# Declared references: (child table, child column, parent table, parent column).
RELATIONSHIPS = [
    ("stg_accounts", "customer_id", "stg_customers", "customer_id"),
    ("stg_transactions", "account_id", "stg_accounts", "account_id"),
    ("fact_transactions", "account_sk", "dim_accounts", "account_sk"),
    ("fact_transactions", "customer_id", "dim_customers", "customer_id"),
    ("dim_accounts", "customer_id", "dim_customers", "customer_id"),
]

# Accepted values of categorical columns, per (table, column).
ACCEPTED = [
    ("stg_accounts", "account_type", ["Checking", "Savings"]),
    ("stg_accounts", "account_status", ["Active", "Closed"]),
    ("stg_transactions", "transaction_status", ["COMPLETED", "FAILED", "PENDING"]),
    ("stg_transactions", "transaction_type", ["DEPOSIT", "WITHDRAWAL", "TRANSFER"]),
    ("dim_customers", "is_current", [True, False]),
    ("dim_accounts", "account_type", ["Checking", "Savings"]),
    ("dim_accounts", "account_status", ["Active", "Closed", "Frozen"]),
    ("fact_transactions", "transaction_type", ["DEPOSIT", "WITHDRAWAL", "TRANSFER"]),
    ("fact_transactions", "transaction_status", ["COMPLETED", "FAILED", "PENDING"]),
    ("fraud_monitoring", "fraud_flag", ["NORMAL", "HIGH_VALUE", "HIGH_FREQUENCY"]),
]


@dataclass
class ModelTables:
    """The tables the suite checks, by model name."""

    tables: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def unique_violations(t: ModelTables) -> DataFrame:
    return _union([check_unique(t[tab], tab, col) for tab, col in UNIQUE])


def not_null_counts(t: ModelTables) -> DataFrame:
    return _union([check_not_null(t[tab], tab, cols) for tab, cols in NOT_NULL])


def relationship_violations(t: ModelTables) -> DataFrame:
    return _union([check_relationships(t[c], c, cc, t[p], pc) for c, cc, p, pc in RELATIONSHIPS])


def accepted_value_violations(t: ModelTables) -> DataFrame:
    return _union([check_accepted_values(t[tab], tab, col, vals) for tab, col, vals in ACCEPTED])


def duplicate_current_customers(dim_cust: DataFrame) -> DataFrame:
    """Customers with more than one current version."""
    return (dim_cust.where("is_current").groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("current_versions")).where("current_versions > 1"))


def no_negative_account_balance(dim_acc: DataFrame) -> DataFrame:
    """Account versions, current or not, with a balance below zero."""
    return dim_acc.where(F.col("balance") < 0).select(
        "account_sk", "account_id", "balance", "effective_from", "is_current")


def positive_transaction_amount(fact: DataFrame) -> DataFrame:
    """Fact rows whose amount is zero or negative."""
    return fact.where(F.col("amount") <= 0).select("transaction_sk", "transaction_id", "account_id", "amount")


def orphan_accounts(dim_acc: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Account versions whose customer is in no customer version; a NULL customer is always reported."""
    known = dim_cust.select("customer_id").where(F.col("customer_id").isNotNull())
    return dim_acc.join(known, "customer_id", "left_anti").select("account_sk", "account_id", "customer_id")


def _row_checks(t: ModelTables, table: str) -> DataFrame | None:
    """All checks that need only the rows of ``table`` themselves, counted in one pass over it."""
    counts = {f"not_null:{table}.{c}": F.count_if(F.col(c).isNull()) for tab, columns in NOT_NULL if tab == table for c in columns}
    for tab, column, accepted in ACCEPTED:
        if tab == table:
            counts[f"accepted_values:{table}.{column}"] = F.count_distinct(F.when(~F.col(column).isin(accepted), F.col(column)))
    if table == "dim_accounts":
        counts["test:no_negative_account_balance"] = F.count_if(F.col("balance") < 0)
    if table == "fact_transactions":
        counts["test:positive_transaction_amount"] = F.count_if(F.col("amount") <= 0)
    if not counts:
        return None
    row = t[table].agg(*[n.alias(f"c{i}") for i, n in enumerate(counts.values())])
    pairs = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(f"c{i}").cast("bigint").alias("failures")) for i, name in enumerate(counts)])
    return row.select(F.explode(pairs).alias("p")).select("p.*")


def _key_checks(t: ModelTables, table: str) -> DataFrame | None:
    """All columns of ``table`` that must be unique: how many of their values several rows hold, in one pass over it."""
    columns = [c for tab, c in UNIQUE if tab == table]
    if not columns:
        return None
    # Values are counted before they are shuffled, so repeated ones cost a row for each task.
    values = t[table].select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("v"))
    repeated = values.select("v.*").where("value is not null").groupBy("column", "value").agg(F.count("*").alias("n")).where("n > 1")
    found = F.create_map(*[x for c in columns for x in (F.lit(c), F.col(f"_{c}"))])
    totals = repeated.agg(*[F.count_if(F.col("column") == c).alias(f"_{c}") for c in columns])
    return totals.select(F.explode(found).alias("column", "failures")).select(
        F.concat(F.lit(f"unique:{table}."), "column").alias("check_name"), F.col("failures").cast("bigint").alias("failures"))


def quality_report(t: ModelTables) -> DataFrame:
    """One row per check: its name, number of failing rows or values, and whether it passed.

    A table is read once for all checks of its rows and once for all its keys, whatever their number.
    """
    parts = [check(t, table) for table in t.tables for check in (_row_checks, _key_checks)]
    count = lambda df, name: df.agg(F.count("*").alias("failures")).select(F.lit(name).alias("check_name"), "failures")
    parts += [count(check_relationships(t[c], c, cc, t[p], pc), f"relationships:{c}.{cc}") for c, cc, p, pc in RELATIONSHIPS]
    parts.append(count(duplicate_current_customers(t["dim_customers"]), "test:duplicate_current_customers"))
    parts.append(count(orphan_accounts(t["dim_accounts"], t["dim_customers"]), "test:orphan_accounts"))
    return _union([p for p in parts if p is not None]).withColumn("passed", F.col("failures") == 0)


def model_tables(stg_c: DataFrame, stg_a: DataFrame, stg_t: DataFrame, dim_c: DataFrame, dim_a: DataFrame,
                 fact: DataFrame) -> ModelTables:
    """All checked tables; summaries and fraud flags are derived from the given ones."""
    return ModelTables({
        "stg_customers": stg_c, "stg_accounts": stg_a, "stg_transactions": stg_t,
        "dim_customers": dim_c, "dim_accounts": dim_a, "fact_transactions": fact,
        "customer_summary": gold.customer_summary(dim_c, dim_a, fact),
        "account_summary": gold.account_summary(dim_a, fact),
        "fraud_monitoring": gold.fraud_monitoring(fact),
    })


class QualityCheckFailed(RuntimeError):
    """Raised when a run's quality report has failing checks."""


def raise_on_failure(report: DataFrame) -> DataFrame:
    """Return ``report`` if every check passed; otherwise raise with the failing checks' names.

    The report is one row per check (56 rows), so collecting the failing names
    is bounded by the size of the suite.
    """
    failed = [r["check_name"] for r in report.where(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise QualityCheckFailed(f"{len(failed)} checks failed: " + ", ".join(sorted(failed)))
    return report
