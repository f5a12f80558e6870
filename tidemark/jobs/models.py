"""Runnable jobs for the silver, history and gold models.

Each job takes a session and the folder that holds the input tables, reads
what it needs with declared schemas, writes its layer table where the model is
persisted, and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.plans import gold, replay, staging
from tidemark.operators.history import merge_upsert, scd2_merge
from tidemark.session import configure, scratch_dir
from tidemark.sources.day_tables import changed_days, day_name, days_holding, read_days, write_days
from tidemark.sources.layers import layer_path, materialize, publish_version, replace_table
from tidemark.sources.tables import read_table

# Default run time of a scheduled run, used when no clock value is passed.
DEFAULT_RUN_TS = "2025-04-02 00:00:00"


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_records")


# Silver ---------------------------------------------------------------------

def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Latest typed row per customer from the landed change records; replaces silver.stg_customers."""
    configure(spark, root)
    return replace_table(staging.stg_customers(_landing(spark, root)), spark, "silver", "stg_customers")


def stg_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Latest typed row per account from the landed change records; replaces silver.stg_accounts."""
    configure(spark, root)
    return replace_table(staging.stg_accounts(_landing(spark, root)), spark, "silver", "stg_accounts")


def stg_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every typed transaction change, not deduplicated; replaces silver.stg_transactions."""
    configure(spark, root)
    return replace_table(staging.stg_transactions(_landing(spark, root)), spark, "silver", "stg_transactions")


# History --------------------------------------------------------------------

def _snapshot(spark, root, history_table, stg_fn, key, run_ts, name):
    configure(spark, root)
    history = read_table(spark, root, history_table)
    source = staging.without_deletes(stg_fn(_landing(spark, root)))
    result = scd2_merge(history, source, key, run_ts)
    return publish_version(result, spark, layer_path(spark, "snapshots", name))


def customers_snapshot(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Advance the customer history by one run and publish it as a new version."""
    return _snapshot(spark, root, "customer_history", staging.stg_customers, "customer_id", run_ts,
                     "customers_snapshot")


def accounts_snapshot(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Advance the account history by one run and publish it as a new version."""
    return _snapshot(spark, root, "account_history", staging.stg_accounts, "account_id", run_ts,
                     "accounts_snapshot")


# Gold -----------------------------------------------------------------------

def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension over the customer history; replaces gold.dim_customers."""
    configure(spark, root)
    return replace_table(gold.dim_customers(read_table(spark, root, "customer_history")), spark, "gold",
                         "dim_customers")


def dim_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account dimension over the account history; replaces gold.dim_accounts."""
    configure(spark, root)
    return replace_table(gold.dim_accounts(read_table(spark, root, "account_history")), spark, "gold",
                         "dim_accounts")


def _dims(spark, root):
    return (gold.dim_customers(read_table(spark, root, "customer_history")),
            gold.dim_accounts(read_table(spark, root, "account_history")))


def fact_transactions_full_rebuild(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """First-run fact: one row per transaction; writes gold.fact_transactions by transaction date."""
    configure(spark, root)
    stg = staging.stg_transactions(_landing(spark, root))
    fact = gold.fact_full_rebuild(stg, _dims(spark, root)[1], run_ts)
    table = layer_path(spark, "gold", "fact_transactions_rebuilt")
    write_days(fact.select(*gold.FACT_COLUMNS), spark, table, "transaction_date", "transaction_id")
    return read_days(spark, table, schemas.TABLES["transaction_facts"]).select(*gold.FACT_COLUMNS)


def fact_baseline(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The fact a merge starts from: the published table, seeded from the given one before the first run."""
    schema = schemas.TABLES["transaction_facts"]
    if (published := read_days(spark, table, schema)) is not None:
        return published
    write_days(read_table(spark, root, "transaction_facts"), spark, table, "transaction_date", "transaction_id")
    return read_days(spark, table, schema)


def persist_fact(spark: SparkSession, table: str, new_rows: DataFrame) -> DataFrame:
    """Merge ``new_rows`` into the published fact ``table`` and return the table read back.

    Only the days that hold new rows or held replaced ones are opened and written.  A day that loses all its
    rows leaves the table.
    """
    schema = schemas.TABLES["transaction_facts"]
    changed = {r["day"] for r in new_rows.select(day_name("transaction_date").alias("day")).distinct().collect()}
    changed |= days_holding(spark, table, new_rows.select("transaction_id"))
    if changed:
        old = read_days(spark, table, schema, changed).select(*gold.FACT_COLUMNS)
        write_days(merge_upsert(old, new_rows, "transaction_id"), spark, table, "transaction_date", "transaction_id", changed)
    return read_days(spark, table, schema).select(*gold.FACT_COLUMNS)


def fact_transactions(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Merge newly landed transaction changes into the fact left by the previous run."""
    configure(spark, root)
    table = layer_path(spark, "gold", "fact_transactions")
    target = fact_baseline(spark, root, table)
    stg = staging.stg_transactions(_landing(spark, root))
    new_rows = materialize(gold.fact_delta_rows(target, stg, _dims(spark, root)[1], run_ts), spark, "fact-delta")
    return persist_fact(spark, table, new_rows)


def fraud_flag_changes(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Transactions whose fraud flag changed between two refreshes because late rows joined their account's hour.

    The second refresh loads the next day's landing records on top.  Its merge leaves most days of the fact as they
    are, so only the days it wrote are read and compared.
    """
    configure(spark, root)
    table, schema = scratch_dir(spark, "fact-refreshes"), schemas.TABLES["transaction_facts"]
    write_days(read_table(spark, root, "transaction_facts"), spark, table, "transaction_date", "transaction_id")
    landed = _landing(spark, root).unionByName(read_table(spark, root, "next_landing_records"))
    target = read_days(spark, table, schema)
    new_rows = gold.fact_delta_rows(target, staging.stg_transactions(landed), _dims(spark, root)[1], run_ts)
    persist_fact(spark, table, materialize(new_rows, spark, "fact-delta"))
    days = changed_days(spark, table)
    return gold.fraud_flag_changes(read_days(spark, table, schema, days, back=1), read_days(spark, table, schema, days))


def account_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current accounts with gross activity from the fact; replaces gold.account_summary."""
    configure(spark, root)
    _, dim_acc = _dims(spark, root)
    out = gold.account_summary(dim_acc, read_table(spark, root, "transaction_facts"))
    return replace_table(out, spark, "gold", "account_summary")


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current customers with holdings and lifetime activity; replaces gold.customer_summary."""
    configure(spark, root)
    dim_cust, dim_acc = _dims(spark, root)
    out = gold.customer_summary(dim_cust, dim_acc, read_table(spark, root, "transaction_facts"))
    return replace_table(out, spark, "gold", "customer_summary")


def fraud_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """Every fact transaction with its hourly count and fraud flag; replaces gold.fraud_monitoring."""
    configure(spark, root)
    out = gold.fraud_monitoring(read_table(spark, root, "transaction_facts"))
    return replace_table(out, spark, "gold", "fraud_monitoring")


# Replays --------------------------------------------------------------------

def snapshot_multi_run(spark: SparkSession, root: str) -> DataFrame:
    """Customer and account history rebuilt from nothing by replaying the landed backlog run by run.

    Both histories are published as new versions, with the runs that opened and
    closed each version, so every run's state can be read back
    (``replay.state_after_run``); the account history is returned.
    """
    configure(spark, root)
    landing = _landing(spark, root)
    customers = replay.history_replay(staging.customer_changes(landing), "customer_id")
    publish_version(customers, spark, layer_path(spark, "snapshots", "customers_snapshot_replay"))
    accounts = replay.history_replay(staging.account_changes(landing), "account_id")
    published = publish_version(accounts, spark, layer_path(spark, "snapshots", "accounts_snapshot_replay"))
    return published.drop("opened_run", "closed_run")


def fact_multi_run(spark: SparkSession, root: str) -> DataFrame:
    """The transaction fact rebuilt from nothing by replaying scheduled incremental runs.

    Each run's fact is published as a new version before the next run reads it.
    Staged rows are materialized once, sorted by ingestion time, so each run's
    slice of them skips unrelated row groups.
    """
    configure(spark, root)
    stg = materialize(staging.stg_transactions(_landing(spark, root)).where(F.col("ingestion_timestamp").isNotNull())
                      .sortWithinPartitions("ingestion_timestamp"), spark, "replay-stg")
    dim_acc = materialize(gold.current_accounts(_dims(spark, root)[1]), spark, "replay-dim")
    return replay.fact_replay(stg, dim_acc, scratch_dir(spark, "fact-replay"))
