"""Runnable jobs over the source-table extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import ledger
from tidemark.session import configure
from tidemark.sources.layers import layer_path
from tidemark.sources.tables import read_table

# Source tables: extract name, table name and key column.
SOURCE_TABLES = [
    ("bank_customers", "customers", "customer_id"),
    ("bank_accounts", "accounts", "account_id"),
    ("bank_transactions", "transactions", "transaction_id"),
]


def _read(spark, root, name):
    configure(spark, root)
    return read_table(spark, root, name)


def ledger_balances(spark: SparkSession, root: str) -> DataFrame:
    """Closing balances after applying completed transactions to opening balances."""
    return ledger.ledger_balances(_read(spark, root, "bank_accounts"), _read(spark, root, "bank_transactions"))


def account_statement(spark: SparkSession, root: str) -> DataFrame:
    """Per-account statement of completed legs with a running total."""
    return ledger.account_statement(_read(spark, root, "bank_transactions"))


def transfer_flows(spark: SparkSession, root: str) -> DataFrame:
    """Transfer totals between each pair of accounts."""
    return ledger.transfer_flows(_read(spark, root, "bank_transactions"))


def source_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the source extracts that break the source system's rules."""
    return ledger.source_constraint_violations(
        _read(spark, root, "bank_customers"), _read(spark, root, "bank_accounts"),
        _read(spark, root, "bank_transactions"))


def snapshot_to_changes(spark: SparkSession, root: str) -> DataFrame:
    """Initial-load change envelopes for every row of the three source tables."""
    frames = [ledger.snapshot_to_changes(_read(spark, root, extract), table, key)
              for extract, table, key in SOURCE_TABLES]
    return reduce(lambda a, b: a.unionByName(b), frames)


def source_table_export(spark: SparkSession, root: str) -> DataFrame:
    """Write each source table under the source layer, replacing the previous copy; report rows written."""
    rows = []
    for extract, table, _ in SOURCE_TABLES:
        df = _read(spark, root, extract)
        path = layer_path(spark, "source", table)
        df.write.mode("overwrite").parquet(path)
        written = spark.read.schema(df.schema).parquet(path)
        rows.append(written.agg(F.count(F.lit(1)).alias("rows_written"))
                    .select(F.lit(table).alias("table_name"), "rows_written"))
    return reduce(lambda a, b: a.unionByName(b), rows)


def approx_distinct_accounts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and distinct transacting accounts per day."""
    return ledger.distinct_accounts_daily(_read(spark, root, "bank_transactions"))


def amount_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Approximate amount percentiles per transaction type."""
    return ledger.amount_quantiles_by_type(_read(spark, root, "bank_transactions"))
