"""Single pipeline steps run on their own over the input tables.

The models and reports compose these steps; running one alone shows exactly
what it contributes (decoding, routing, typing, ranking, joining, keying) and
lets each be checked in isolation.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import (
    decode_utf8, epoch_to_iso_millis, hour_bucket, parse_payload, payload_path, surrogate_key,
    time_partitions, topic_table, try_integer, try_money, try_timestamp,
)
from tidemark.jobs.models import DEFAULT_RUN_TS
from tidemark.operators.history import high_water_mark as hwm
from tidemark.operators.history import incremental_rows as delta_rows
from tidemark.operators.history import scd2_merge
from tidemark.plans import gold, loading, staging
from tidemark.plans.feed import decode_change_records
from tidemark.session import configure
from tidemark.sources.layers import layer_path, move_path, path_exists, replace_table
from tidemark.sources.tables import read_table
from tidemark.streaming import changes

SOURCE_TABLES = [("bank_customers", "customers"), ("bank_accounts", "accounts"),
                 ("bank_transactions", "transactions")]


def _after(field: str):
    """A field of the row image of parsed changes, as text."""
    return payload_path("_v", "after." + field)


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark, root)
    return read_table(spark, root, name)


# Sources and sinks ------------------------------------------------------------

def source_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the three source tables, read with declared schemas, as (table_name, row_json)."""
    frames = [_read(spark, root, extract).select(F.lit(table).alias("table_name"),
                                                 F.to_json(F.struct("*")).alias("row_json"))
              for extract, table in SOURCE_TABLES]
    return reduce(lambda a, b: a.unionByName(b), frames)


def landing_sink(spark: SparkSession, root: str) -> DataFrame:
    """Decode the change records and write them as hour-partitioned landing files; returns the landed rows.

    The same writer lands streaming micro-batches; here it lands the whole table
    as one batch, once per input dataset: running again returns the rows landed
    the first time instead of landing them twice.
    """
    messages = _read(spark, root, "change_messages")
    out = layer_path(spark, "landing", "batch")
    if not path_exists(spark, out):
        # Landed aside and moved in one step: the folder exists only when every table is in it.
        attempt = layer_path(spark, "landing", f"attempt-{uuid.uuid4().hex}")
        changes.landing_writer(attempt)(messages, 0)
        move_path(spark, attempt, out)
    return changes.read_landed(spark, out)


def landing_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landing files under the batch landing's ``raw/`` prefix: path, table and size, oldest path first.

    Listing uses the binary-file source selecting only path and length, so file
    contents are never read and unreadable files are still listed.
    """
    landing_sink(spark, root)
    raw = layer_path(spark, "landing", "batch") + "/raw"
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(raw).select("path", "length"))
    rel = F.regexp_extract("path", r".*/(raw/.*)$", 1)
    return files.select(rel.alias("source_path"), F.split(rel, "/")[1].alias("table_name"),
                        F.col("length").alias("size_bytes")).orderBy("source_path")


def layer_tables(spark: SparkSession, root: str) -> DataFrame:
    """Replace the three silver tables in the silver layer; report each table's layer, name and rows."""
    landing = _read(spark, root, "landing_records")
    built = [("stg_customers", staging.stg_customers(landing)), ("stg_accounts", staging.stg_accounts(landing)),
             ("stg_transactions", staging.stg_transactions(landing))]
    frames = [replace_table(df, spark, "silver", name).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit("silver").alias("layer"), F.lit(name).alias("table_name"), "rows")
              for name, df in built]
    return reduce(lambda a, b: a.unionByName(b), frames)


# Projections and predicates -----------------------------------------------

def normalize_records(spark: SparkSession, root: str) -> DataFrame:
    """Broker records as landing rows: decoded key and payload, ISO broker time, empty values as NULL."""
    return decode_change_records(_read(spark, root, "change_messages")).drop("ingestion_timestamp", "source_file")


def route_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Each broker record with the table its topic routes it to (the text after the last dot)."""
    m = _read(spark, root, "change_messages")
    return m.select(topic_table("topic").alias("table_name"), "topic", "partition", "offset")


def flatten_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every landed customer change with its row image typed; keyless rows included."""
    return staging.customer_changes(_read(spark, root, "landing_records")).select(
        *schemas.BANK_CUSTOMERS.fieldNames())


def flatten_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Every landed account change with its row image typed; keyless rows included."""
    return staging.account_changes(_read(spark, root, "landing_records")).select(
        "account_id", "customer_id", "account_type", "account_status", "currency", "balance", "created_at",
        "updated_at")


def flatten_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every landed transaction change with its row image typed; keyless rows included."""
    p = staging.parsed_changes(_read(spark, root, "landing_records"), "transactions")
    return p.select(_after("transaction_id").alias("transaction_id"),
                    try_integer(_after("account_id")).alias("account_id"),
                    _after("transaction_type").alias("transaction_type"),
                    try_money(_after("amount")).alias("amount"),
                    try_integer(_after("related_account_id")).alias("related_account_id"),
                    _after("transaction_status").alias("transaction_status"),
                    try_timestamp(_after("transaction_date")).alias("transaction_date"))


def change_metadata(spark: SparkSession, root: str) -> DataFrame:
    """The change-metadata columns of every landed record: operation, snapshot flag, log positions, lineage."""
    p = staging.parsed_changes(_read(spark, root, "landing_records"))
    return p.select(*staging.change_metadata())


def drop_keyless_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per table, landed changes kept and dropped by the rule that a change needs a business key."""
    landing = _read(spark, root, "landing_records")
    keyed = [("customers", staging.customer_changes(landing), "customer_id"),
             ("accounts", staging.account_changes(landing), "account_id"),
             ("transactions", staging.parsed_changes(landing, "transactions")
              .select(payload_path("_v", "after.transaction_id").alias("transaction_id")), "transaction_id")]
    frames = [df.agg(F.count(F.col(key)).alias("kept"),
                     F.count(F.when(F.col(key).isNull(), 1)).alias("dropped"))
              .select(F.lit(table).alias("table_name"), "kept", "dropped") for table, df, key in keyed]
    return reduce(lambda a, b: a.unionByName(b), frames)


def exclude_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Staged transaction changes whose operation is not a delete (a NULL operation is kept)."""
    return staging.without_deletes(staging.stg_transactions(_read(spark, root, "landing_records")))


def current_versions(spark: SparkSession, root: str) -> DataFrame:
    """Account dimension rows whose version is open-ended."""
    return gold.dim_accounts(_read(spark, root, "account_history")).where("is_current")


def incremental_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged transaction changes newer than the fact's high-water mark, or of transactions it lacks."""
    fact = _read(spark, root, "transaction_facts")
    stg = staging.without_deletes(staging.stg_transactions(_read(spark, root, "landing_records")))
    return delta_rows(stg, fact, "transaction_id", "ingestion_timestamp")


def fraud_rules(spark: SparkSession, root: str) -> DataFrame:
    """The fraud rule applied to every fact row: amount, hourly count and the first rule that matches."""
    return gold.fraud_monitoring(_read(spark, root, "transaction_facts")).select(
        "transaction_id", "amount", "transactions_per_hour", "fraud_flag")


# Joins ----------------------------------------------------------------------

def enrich_current_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Latest staged transactions left-joined to their account's current version."""
    stg = staging.stg_transactions(_read(spark, root, "landing_records"))
    fact = gold.fact_full_rebuild(stg, gold.dim_accounts(_read(spark, root, "account_history")), DEFAULT_RUN_TS)
    return fact.select("transaction_id", "account_id", "account_sk", "customer_id", "account_type", "currency")


def join_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Current customers joined to their pre-aggregated holdings and activity (no fan-out)."""
    return gold.customer_summary(gold.dim_customers(_read(spark, root, "customer_history")),
                                 gold.dim_accounts(_read(spark, root, "account_history")),
                                 _read(spark, root, "transaction_facts"))


def join_hour_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row with the number of its account's rows in the same clock hour."""
    return gold.fraud_monitoring(_read(spark, root, "transaction_facts")).select(
        "transaction_id", "account_id", "transaction_date", "transactions_per_hour")


def unseen_keys(spark: SparkSession, root: str) -> DataFrame:
    """Staged transaction changes whose transaction id the fact does not hold."""
    fact = _read(spark, root, "transaction_facts")
    stg = staging.stg_transactions(_read(spark, root, "landing_records"))
    return stg.join(fact.select("transaction_id"), "transaction_id", "left_anti")


def skip_loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """Listed landing files without a SUCCESS audit row; files that only failed are retried."""
    listing = _read(spark, root, "landing_files")
    audit = _read(spark, root, "ingestion_audit")
    return listing.join(loading.loaded_paths(audit), "source_path", "left_anti")


# Aggregations -----------------------------------------------------------------

def account_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per account: rows, total, average, deposits, withdrawals and latest time from the fact."""
    fact = _read(spark, root, "transaction_facts")
    return gold.activity_rollup(fact.where(F.col("account_id").isNotNull()), "account_id", F.count(F.lit(1))).select(
        "account_id", F.col("_n").alias("total_transactions"), F.col("_total").alias("total_amount"),
        F.col("_avg").cast("decimal(16,6)").alias("avg_transaction"), F.col("_dep").alias("deposits"),
        F.col("_wd").alias("withdrawals"), F.col("_last").alias("last_transaction"))


def customer_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: current accounts (closed ones included) and their total balance."""
    dim = gold.dim_accounts(_read(spark, root, "account_history"))
    return dim.where("is_current").groupBy("customer_id").agg(
        F.count("account_id").alias("total_accounts"), F.sum("balance").alias("current_total_balance"))


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: transactions, amount, deposits, withdrawals and latest time from the fact."""
    fact = _read(spark, root, "transaction_facts")
    return gold.activity_rollup(fact.where(F.col("customer_id").isNotNull()), "customer_id",
                          F.count("transaction_id")).select(
        "customer_id", F.col("_n").alias("total_transactions"), F.col("_total").alias("lifetime_transaction_amount"),
        F.col("_dep").alias("total_deposits"), F.col("_wd").alias("total_withdrawals"),
        F.col("_last").alias("last_transaction"))


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """The fact's latest ingestion time, or 1900-01-01 when it is empty, as one row."""
    fact = _read(spark, root, "transaction_facts")
    return spark.range(1).select(hwm(fact, "ingestion_timestamp").alias("high_water_mark"))


# Scalar functions over the tables ---------------------------------------------

def parse_payload_check(spark: SparkSession, root: str) -> DataFrame:
    """Per landed record: whether its payload parses (invalid JSON and repeated keys give NULL) and its op."""
    landing = _read(spark, root, "landing_records")
    v = parse_payload("payload")
    return landing.select("kafka_topic", "kafka_partition", "kafka_offset", v.isNotNull().alias("valid_json"),
                          payload_path(v, "op").alias("op"))


def payload_fields(spark: SparkSession, root: str) -> DataFrame:
    """Per landed record: row-image key, operation, LSN and source table read as text by path."""
    p = staging.parsed_changes(_read(spark, root, "landing_records"))
    key = F.coalesce(payload_path("_v", "after.customer_id"), payload_path("_v", "after.account_id"),
                     payload_path("_v", "after.transaction_id"))
    return p.select("kafka_topic", "kafka_offset", key.alias("key_text"), payload_path("_v", "op").alias("op"),
                    payload_path("_v", "source.lsn").alias("lsn_text"),
                    payload_path("_v", "source.table").alias("source_table"))


def typed_fields(spark: SparkSession, root: str) -> DataFrame:
    """Per landed account record: key and time text beside their lenient typed values, and the typed balance."""
    p = staging.parsed_changes(_read(spark, root, "landing_records"), "accounts")
    return p.select(_after("account_id").alias("account_id_text"),
                    try_integer(_after("account_id")).alias("account_id"),
                    try_money(_after("balance")).alias("balance"),
                    _after("updated_at").alias("updated_at_text"),
                    try_timestamp(_after("updated_at")).alias("updated_at"))


def decode_records(spark: SparkSession, root: str) -> DataFrame:
    """Per broker record: key and value bytes as text (invalid UTF-8 replaced) and broker time as ISO text."""
    m = _read(spark, root, "change_messages")
    return m.select("topic", "partition", "offset", decode_utf8("key").alias("key_text"),
                    decode_utf8("value").alias("value_text"), epoch_to_iso_millis("timestamp").alias("broker_time"))


def landing_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Per landed record: UTC year, month, day and hour of its landing time, beside the partition columns."""
    landing = _read(spark, root, "landing_records")
    ing = try_timestamp("ingestion_timestamp")
    parts = [c.alias("ingest_" + n) for c, n in zip(time_partitions(ing), ["year", "month", "day", "hour"])]
    return landing.select("source_file", "year", "month", "day", "hour", *parts)


def hour_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Per fact row: its transaction time and the start of that clock hour."""
    fact = _read(spark, root, "transaction_facts")
    return fact.select("transaction_id", "transaction_date", hour_bucket("transaction_date").alias("hour_start"))


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per account version: id, version start and the MD5 surrogate key built from them."""
    h = _read(spark, root, "account_history")
    return h.select("account_id", "dbt_valid_from",
                    surrogate_key("account_id", "dbt_valid_from", timestamp_parts=(1,)).alias("account_sk"))


# History ----------------------------------------------------------------------

def scd2_hard_deletes(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Account versions a run closes because their account left the current source rows."""
    history = _read(spark, root, "account_history")
    source = staging.without_deletes(staging.stg_accounts(_read(spark, root, "landing_records")))
    merged = scd2_merge(history, source, "account_id", run_ts)
    return merged.where(F.col("dbt_valid_to") == F.lit(run_ts).cast("timestamp_ntz")).join(
        source.select("account_id"), "account_id", "left_anti")
