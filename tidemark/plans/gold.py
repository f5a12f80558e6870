"""Gold models: versioned dimensions, the transaction fact and the reporting marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import hour_bucket, surrogate_key, to_ts, zero_fill
from tidemark.operators.dedup import desc_nulls_first, latest_per_key
from tidemark.operators.history import incremental_rows, merge_upsert
from tidemark.plans.staging import TRANSACTION_ORDER, latest_transactions, without_deletes
from tidemark.sources.layers import materialize

# Fraud thresholds: a single transaction of at least this amount is high value,
# and this many transactions of one account in one clock hour are high frequency.
HIGH_VALUE_AMOUNT = 10000
HIGH_FREQUENCY_COUNT = 10

FACT_COLUMNS = [
    "transaction_sk", "account_sk", "transaction_id", "account_id", "customer_id",
    "transaction_type", "transaction_status", "amount", "related_account_id", "transaction_date",
    "account_type", "currency", "ingestion_timestamp", "gold_load_timestamp",
]


def _dimension(history: DataFrame, key: str, sk: str, business: list[str]) -> DataFrame:
    return history.select(
        surrogate_key(key, "dbt_valid_from", timestamp_parts=(1,)).alias(sk),
        *[F.col(c) for c in business],
        F.col("dbt_valid_from").alias("effective_from"),
        F.col("dbt_valid_to").alias("effective_to"),
        F.col("dbt_valid_to").isNull().alias("is_current"),
    )


def dim_customers(history: DataFrame) -> DataFrame:
    """One row per customer version with a surrogate key of id and version start."""
    return _dimension(history, "customer_id", "customer_sk", [
        "customer_id", "first_name", "last_name", "email", "phone", "created_at", "updated_at"])


def dim_accounts(history: DataFrame) -> DataFrame:
    """One row per account version with a surrogate key of id and version start."""
    dim = _dimension(history, "account_id", "account_sk", [
        "account_id", "customer_id", "account_type", "account_status", "currency", "balance",
        "created_at", "updated_at"])
    return dim.withColumn("balance", F.col("balance").cast("decimal(18,2)"))


def current_accounts(dim: DataFrame) -> DataFrame:
    """One current version per account: the open one with the latest start."""
    return latest_per_key(dim.where("is_current"), ["account_id"], [F.col("effective_from").desc_nulls_last()])


def fact_rows(staged_latest: DataFrame, dim_acc: DataFrame, run_ts, is_current: bool = False) -> DataFrame:
    """Fact rows for staged transactions, enriched with the account's current version.

    The account side has one row per account, so the left join never fans out.
    It is written before the join: adaptive execution splits a hot account only
    when both sides are shuffled for the join alone, not for a window below it.
    ``is_current`` says that ``dim_acc`` is such a table already.
    """
    current = dim_acc if is_current else materialize(current_accounts(dim_acc), dim_acc.sparkSession, "current-accounts")
    acc = current.select(
        "account_id", "account_sk", F.col("customer_id").alias("_customer_id"),
        F.col("account_type").alias("_account_type"), F.col("currency").alias("_currency"))
    t = staged_latest.join(acc, "account_id", "left")
    return t.select(
        surrogate_key("transaction_id").alias("transaction_sk"),
        "account_sk",
        "transaction_id",
        "account_id",
        F.col("_customer_id").alias("customer_id"),
        "transaction_type",
        "transaction_status",
        strict_amount(F.col("amount")).alias("amount"),
        "related_account_id",
        "transaction_date",
        F.col("_account_type").alias("account_type"),
        F.col("_currency").alias("currency"),
        "ingestion_timestamp",
        to_ts(run_ts).alias("gold_load_timestamp"),
    )


def strict_amount(amount: Column) -> Column:
    """Amount as decimal(12,2); an amount that does not fit fails the run."""
    narrowed = amount.try_cast("decimal(12,2)")
    return F.when(amount.isNotNull() & narrowed.isNull(),
                  F.raise_error(F.concat(F.lit("amount does not fit decimal(12,2): "), amount.cast("string")))
                  ).otherwise(narrowed).cast("decimal(12,2)")


def fact_full_rebuild(stg: DataFrame, dim_acc: DataFrame, run_ts) -> DataFrame:
    """The fact from scratch: one row per transaction id, from its latest staged change."""
    return fact_rows(latest_transactions(without_deletes(stg)), dim_acc, run_ts)


def fact_delta_rows(fact: DataFrame, stg: DataFrame, dim_acc: DataFrame, run_ts) -> DataFrame:
    """Fact rows for the transactions a run loads: one per delta transaction id.

    The delta is staged rows ingested after the fact's latest ingestion time, plus
    rows of transactions the fact lacks, whatever their time; an update to a known
    transaction at or before that mark is ignored.
    """
    delta = incremental_rows(without_deletes(stg), fact, "transaction_id", "ingestion_timestamp")
    delta = latest_per_key(delta, ["transaction_id"], desc_nulls_first(*TRANSACTION_ORDER))
    return fact_rows(delta, dim_acc, run_ts)


def delta_rows(delta: DataFrame, dim_acc: DataFrame, run_ts) -> DataFrame:
    """Fact rows of already-selected delta changes, one per transaction; ``dim_acc`` holds one current version per account."""
    latest = latest_per_key(delta, ["transaction_id"], desc_nulls_first(*TRANSACTION_ORDER))
    return fact_rows(latest, dim_acc, run_ts, is_current=True)


def fact_incremental(fact: DataFrame, stg: DataFrame, dim_acc: DataFrame, run_ts) -> DataFrame:
    """Merge newly staged transaction changes into an existing fact.

    Delta transactions replace their fact rows; all other fact rows are kept as
    they are, repeats included.
    """
    new_rows = fact_delta_rows(fact, stg, dim_acc, run_ts)
    return merge_upsert(fact.select(*FACT_COLUMNS), new_rows, "transaction_id")


# Marts ---------------------------------------------------------------------

def activity_rollup(fact: DataFrame, key: str, count_col) -> DataFrame:
    """Per ``key``: row count (as ``count_col`` counts), amount sum and mean, deposit and withdrawal sums, latest time.

    Deposits and withdrawals match the type text exactly; other rows add 0.
    """
    amount = F.col("amount")
    return fact.groupBy(key).agg(
        count_col.alias("_n"),
        F.sum(amount).alias("_total"),
        F.avg(amount).alias("_avg"),
        F.sum(F.when(F.col("transaction_type") == "DEPOSIT", amount).otherwise(0)).alias("_dep"),
        F.sum(F.when(F.col("transaction_type") == "WITHDRAWAL", amount).otherwise(0)).alias("_wd"),
        F.max("transaction_date").alias("_last"),
    )


def account_summary(dim_acc: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per current account version with gross activity totals.

    Activity is aggregated before the join (partial aggregation on the map side),
    so the join sees one row per account.
    """
    act = activity_rollup(fact.where(F.col("account_id").isNotNull()), "account_id", F.count(F.lit(1)))
    acc = dim_acc.where("is_current")
    j = acc.join(act, "account_id", "left")
    return j.select(
        "account_sk", "account_id", "customer_id", "account_type", "account_status", "currency",
        "balance", "created_at",
        zero_fill("_n").cast("bigint").alias("total_transactions"),
        zero_fill("_total").cast("decimal(22,2)").alias("total_amount"),
        zero_fill("_avg").cast("decimal(16,6)").alias("avg_transaction"),
        zero_fill("_dep").cast("decimal(22,2)").alias("deposits"),
        zero_fill("_wd").cast("decimal(22,2)").alias("withdrawals"),
        F.col("_last").alias("last_transaction"),
    )


def customer_summary(dim_cust: DataFrame, dim_acc: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per current customer version with holdings and lifetime activity."""
    holdings = dim_acc.where("is_current").groupBy("customer_id").agg(
        F.count("account_id").alias("_accounts"), F.sum("balance").alias("_balance"))
    act = activity_rollup(fact.where(F.col("customer_id").isNotNull()), "customer_id", F.count("transaction_id"))
    cust = dim_cust.where("is_current")
    j = cust.join(holdings, "customer_id", "left").join(act, "customer_id", "left")
    return j.select(
        "customer_sk", "customer_id", "first_name", "last_name", "email", "phone", "created_at",
        zero_fill("_accounts").cast("bigint").alias("total_accounts"),
        zero_fill("_balance").cast("decimal(28,2)").alias("current_total_balance"),
        zero_fill("_n").cast("bigint").alias("total_transactions"),
        zero_fill("_total").cast("decimal(22,2)").alias("lifetime_transaction_amount"),
        zero_fill("_dep").cast("decimal(22,2)").alias("total_deposits"),
        zero_fill("_wd").cast("decimal(22,2)").alias("total_withdrawals"),
        F.col("_last").alias("last_transaction"),
    )


def hourly_counts(fact: DataFrame) -> DataFrame:
    """Rows per (account, clock hour); rows with a NULL account or time are left out."""
    return (
        fact.where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("account_id", hour_bucket("transaction_date").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("_amount"))
    )


def fraud_flag(amount, per_hour, high_value=HIGH_VALUE_AMOUNT, high_frequency=HIGH_FREQUENCY_COUNT):
    """First match wins: high value, then high frequency, else normal."""
    return (
        F.when(amount >= high_value, "HIGH_VALUE")
        .when(per_hour >= high_frequency, "HIGH_FREQUENCY")
        .otherwise("NORMAL")
    )


def fraud_monitoring(fact: DataFrame, high_value=HIGH_VALUE_AMOUNT, high_frequency=HIGH_FREQUENCY_COUNT) -> DataFrame:
    """Every fact row with its account's count in that clock hour and a fraud flag.

    Counts are aggregated per (account, hour) with map-side partial aggregation
    and joined back on that pair; a busy account spreads over its hours, and the
    join is re-planned at run time (broadcast or skew split) from measured sizes.
    """
    counts = hourly_counts(fact).select(
        F.col("account_id").alias("_acc"), F.col("hour_start").alias("_hour"),
        F.col("transactions").alias("transactions_per_hour"))
    f = fact.withColumn("_hour_key", hour_bucket("transaction_date"))
    j = f.join(counts, (f["account_id"] == counts["_acc"]) & (f["_hour_key"] == counts["_hour"]), "left")
    return j.select(
        "transaction_sk", "transaction_id", "account_id", "customer_id", "amount",
        "transaction_type", "transaction_status", "transaction_date",
        F.col("transactions_per_hour").cast("bigint").alias("transactions_per_hour"),
        fraud_flag(F.col("amount"), F.col("transactions_per_hour"), high_value, high_frequency).alias("fraud_flag"),
    )


def fraud_flag_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` whose flag changed because more rows joined their account's clock hour.

    Both are states of the fact, or of those days in which it changed.  Rows that are new in their hour are not
    listed: their flag is their first.
    """
    hour = lambda df: df.withColumn("_hour", hour_bucket("transaction_date"))
    counts = lambda df, name: hourly_counts(df).select("account_id", F.col("hour_start").alias("_hour"), F.col("transactions").alias(name))
    grown = counts(before, "previous_transactions_per_hour").join(counts(after, "transactions_per_hour"), ["account_id", "_hour"]).where(
        "transactions_per_hour > previous_transactions_per_hour")
    flags = (fraud_flag(F.col("amount"), F.col(c)) for c in ("previous_transactions_per_hour", "transactions_per_hour"))
    rows = hour(after).join(grown, ["account_id", "_hour"]).withColumns(dict(zip(("previous_flag", "fraud_flag"), flags)))
    changed = rows.where("previous_flag <> fraud_flag")
    old = hour(before).select("transaction_id", "account_id", "_hour")
    return changed.join(old, ["transaction_id", "account_id", "_hour"], "left_semi").select(
        "transaction_id", "account_id", "transaction_date", "amount", "previous_transactions_per_hour", "transactions_per_hour", "previous_flag", "fraud_flag")
