"""One end-to-end refresh: raw load, silver, history, gold, marts and checks, in that order.

A refresh starts from the history and fact its previous run published (the
given tables on the first run), so consecutive refreshes over new landing
files advance the same state.  Every step publishes its tables only when its
write commits (new history and fact versions, replaced silver and gold
tables), and the raw load skips files already audited.  A refresh that fails
part-way can simply be run again; running a finished refresh again changes
nothing, because the type 2 merge and the fact merge are idempotent for the
same input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.loading import run_load
from tidemark import schemas
from tidemark.jobs.models import DEFAULT_RUN_TS, fact_baseline, persist_fact
from tidemark.operators.history import scd2_merge
from tidemark.functions import parse_payload
from tidemark.plans import gold, loading, quality, staging
from tidemark.session import configure
from tidemark.sources.layers import layer_path, materialize, publish_version, read_versioned, replace_table
from tidemark.sources.tables import read_table


def _previous(spark: SparkSession, root: str, state: str, name: str) -> DataFrame:
    """The state a refresh starts from: its own last published table, or the given one on the first run."""
    published = read_versioned(spark, f"{state}/{name}", schemas.TABLES[name])
    return published if published is not None else read_table(spark, root, name)


def _count(df: DataFrame, step: str, table: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(step).alias("step"), F.lit(table).alias("table_name"), "rows")


def incremental_refresh(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS,
                        fail_on_check: bool = False) -> DataFrame:
    """Run one refresh over the tables under ``root``; returns rows per step and table, then check results.

    Columns: step, table_name, rows (rows written, or failures for a check) and
    passed (NULL for data steps); a last row ``run/status`` holds the number of
    failed checks and whether all passed.  A failed check marks the run as
    failed but rolls nothing back; with ``fail_on_check`` it also raises
    ``QualityCheckFailed`` after every table is written.
    """
    configure(spark, root)
    state = layer_path(spark, "refresh", "state")
    load = run_load(spark, root)
    # Rows of files that the load rejected must not reach the silver tables.
    rejected = load["outcomes"].where(~F.col("loadable")).select(F.col("source_path").alias("source_file"))
    landing = read_table(spark, root, "landing_records").join(rejected, "source_file", "left_anti")

    stg_c = replace_table(staging.stg_customers(landing), spark, "silver", "stg_customers")
    stg_a = replace_table(staging.stg_accounts(landing), spark, "silver", "stg_accounts")
    stg_t = replace_table(staging.stg_transactions(landing), spark, "silver", "stg_transactions")

    hist_c = publish_version(scd2_merge(_previous(spark, root, state, "customer_history"),
                                        staging.without_deletes(stg_c), "customer_id", run_ts),
                             spark, f"{state}/customer_history")
    hist_a = publish_version(scd2_merge(_previous(spark, root, state, "account_history"),
                                        staging.without_deletes(stg_a), "account_id", run_ts),
                             spark, f"{state}/account_history")

    dim_c = replace_table(gold.dim_customers(hist_c), spark, "gold", "dim_customers")
    dim_a = replace_table(gold.dim_accounts(hist_a), spark, "gold", "dim_accounts")
    target = fact_baseline(spark, root, f"{state}/transaction_facts_by_day")
    new_rows = materialize(gold.fact_delta_rows(target, stg_t, dim_a, run_ts), spark, "refresh-delta")
    fact = persist_fact(spark, f"{state}/transaction_facts_by_day", new_rows)
    acc_sum = replace_table(gold.account_summary(dim_a, fact), spark, "gold", "account_summary")
    cust_sum = replace_table(gold.customer_summary(dim_c, dim_a, fact), spark, "gold", "customer_summary")
    fraud = replace_table(gold.fraud_monitoring(fact), spark, "gold", "fraud_monitoring")

    tables = quality.ModelTables({
        "stg_customers": stg_c, "stg_accounts": stg_a, "stg_transactions": stg_t,
        "dim_customers": dim_c, "dim_accounts": dim_a, "fact_transactions": fact,
        "customer_summary": cust_sum, "account_summary": acc_sum, "fraud_monitoring": fraud,
    })
    checks = materialize(quality.quality_report(tables), spark, "refresh-checks")
    if fail_on_check:
        quality.raise_on_failure(checks)
    report = checks.select(
        F.lit("check").alias("step"), F.col("check_name").alias("table_name"), F.col("failures").alias("rows"),
        "passed")
    steps = [
        _count(load["rows"], "raw_load", "raw_log"), _count(load["audit"], "raw_load", "ingestion_audit"),
        _count(stg_c, "silver", "stg_customers"), _count(stg_a, "silver", "stg_accounts"),
        _count(stg_t, "silver", "stg_transactions"),
        _count(hist_c, "history", "customers_snapshot"), _count(hist_a, "history", "accounts_snapshot"),
        _count(dim_c, "gold", "dim_customers"), _count(dim_a, "gold", "dim_accounts"),
        _count(fact, "gold", "fact_transactions"), _count(acc_sum, "marts", "account_summary"),
        _count(cust_sum, "marts", "customer_summary"), _count(fraud, "marts", "fraud_monitoring"),
    ]
    data = reduce(lambda a, b: a.unionByName(b), steps).withColumn("passed", F.lit(None).cast("boolean"))
    status = checks.agg(F.count(F.when(~F.col("passed"), 1)).alias("rows")).select(
        F.lit("run").alias("step"), F.lit("status").alias("table_name"), "rows", (F.col("rows") == 0).alias("passed"))
    return data.unionByName(report).unionByName(status)


# A refresh that resumes ---------------------------------------------------------

class Steps:
    """The finished steps of one refresh: a step's table is kept when its write commits, and not computed again.

    So a refresh that failed resumes behind its last finished step, and one that is replayed gives the same tables.
    """

    def __init__(self, spark: SparkSession, refresh: str):
        self.spark, self.folder = spark, layer_path(spark, "refreshes", refresh)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        finished = read_versioned(self.spark, f"{self.folder}/{name}", df.schema)
        return finished if finished is not None else publish_version(df, self.spark, f"{self.folder}/{name}")


def refresh_tables(spark: SparkSession, root: str, steps: Steps, run_ts: str) -> dict[str, dict[str, DataFrame]]:
    """Raw log, silver, history, fact and marts of one refresh, by step and table; each reads what the earlier ones wrote."""
    landing, audit = read_table(spark, root, "landing_records"), read_table(spark, root, "ingestion_audit")
    outcomes = steps.table("outcomes", loading.attempted_outcomes(read_table(spark, root, "landing_files"), landing, audit))
    earlier = loading.loaded_paths(audit).distinct().select(
        "source_path", F.regexp_extract("source_path", "^[^/]+/([^/]+)/", 1).alias("table_name"), F.lit(True).alias("loadable"))
    # The payload is parsed here, once; everything below reads the raw log.
    raw = lambda files: loading.raw_log_rows(landing, files).withColumn("payload", parse_payload("payload"))
    added, before = steps.table("raw_added", raw(outcomes)), steps.table("raw_before", raw(earlier))
    log = before.unionByName(added)

    silver = {name: steps.table(name, build(log)) for name, build in (
        ("stg_customers", staging.stg_customers), ("stg_accounts", staging.stg_accounts), ("stg_transactions", staging.stg_transactions))}
    history = {f"{entity}s_snapshot": steps.table(f"{entity}s_snapshot", scd2_merge(
        read_table(spark, root, f"{entity}_history"), staging.without_deletes(silver[f"stg_{entity}s"]), f"{entity}_id", run_ts))
        for entity in ("customer", "account")}
    dim_c, dim_a = gold.dim_customers(history["customers_snapshot"]), gold.dim_accounts(history["accounts_snapshot"])
    fact = steps.table("fact_transactions", gold.fact_incremental(read_table(spark, root, "transaction_facts"), silver["stg_transactions"], dim_a, run_ts))
    marts = {name: steps.table(name, df) for name, df in (
        ("account_summary", gold.account_summary(dim_a, fact)), ("customer_summary", gold.customer_summary(dim_c, dim_a, fact)),
        ("fraud_monitoring", gold.fraud_monitoring(fact)))}
    return {"raw_load": {f"bronze_{t}": added.where(F.col("table_name") == t) for t in staging.ENTITY_KEYS}, "silver": silver,
            "history": history, "fact": {"fact_transactions": fact}, "marts": marts}


def incremental_refresh_summary(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Rows per step and table of one refresh; for checks, the rows they find.

    ``run_ts`` names the refresh: run again with the same one, it resumes or replays it.
    """
    configure(spark, root)
    tables = refresh_tables(spark, root, Steps(spark, run_ts.replace(" ", "T").replace(":", "")), run_ts)
    dim_c, dim_a = gold.dim_customers(tables["history"]["customers_snapshot"]), gold.dim_accounts(tables["history"]["accounts_snapshot"])
    models = quality.ModelTables(tables["silver"] | tables["fact"] | tables["marts"] | {"dim_customers": dim_c, "dim_accounts": dim_a})
    tables["checks"] = {
        "check_unique": quality.unique_violations(models),
        "check_not_null": quality.not_null_counts(models).where("not passed"),
        "check_relationships": quality.relationship_violations(models),
        "check_accepted_values": quality.accepted_value_violations(models),
        "duplicate_current_customers": quality.duplicate_current_customers(dim_c),
        "no_negative_account_balance": quality.no_negative_account_balance(dim_a),
        "positive_transaction_amount": quality.positive_transaction_amount(models["fact_transactions"]),
        "orphan_accounts": quality.orphan_accounts(dim_a, dim_c),
    }
    counts = [_count(df, step, name).withColumnRenamed("rows", "row_count") for step, of in tables.items() for name, df in of.items()]
    return reduce(lambda a, b: a.unionByName(b), counts)
