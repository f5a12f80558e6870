"""Silver models: typed rows from landed change envelopes.

A change envelope holds the row image in ``after``, the operation in ``op`` and
log positions in ``source``.  Every field is read leniently: a missing path,
JSON null or unparsable text gives NULL, never an error, so one bad record
never stops a load.  The payload is parsed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

from tidemark.functions import parse_payload, payload_path, try_integer, try_money, try_timestamp
from tidemark.operators.dedup import desc_nulls_first, latest_per_key

# Order that picks a customer's or account's latest change.
LATEST_ORDER = ("updated_at", "source_lsn", "kafka_partition", "kafka_offset", "ingestion_timestamp")
# Order that picks a transaction's latest change (transactions carry no updated_at).
TRANSACTION_ORDER = ("source_lsn", "kafka_partition", "kafka_offset", "ingestion_timestamp")

ENTITY_KEYS = {"customers": "customer_id", "accounts": "account_id", "transactions": "transaction_id"}


def _as_time(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, StringType):
        return try_timestamp(F.col(name))
    return F.col(name).cast("timestamp_ntz")


def evaluated_once(expr: Column) -> Column:
    """``expr`` produced by a one-element generator, so filters on it stay above it.

    Catalyst pushes a filter through a projection by inlining the projected
    expression into the filter, which would evaluate an expensive expression
    such as a JSON parse twice: once to filter and once to project.  A filter on
    a generator's output cannot move below the generator, so the expression is
    evaluated once per row.
    """
    return F.explode(F.array(expr))


def parsed_changes(changes: DataFrame, table: str | None = None) -> DataFrame:
    """Landed or raw-log rows with the payload parsed once into column ``_v``.

    Accepts the landing layout (payload and times as text) or the raw-log layout
    (payload as a variant, times typed).  With ``table``, keeps rows whose topic
    ends with ``.<table>``.
    """
    if table is not None:
        changes = changes.where(F.col("kafka_topic").endswith("." + table))
    payload = F.col("payload")
    if not isinstance(changes.schema["payload"].dataType, VariantType):
        payload = evaluated_once(parse_payload(payload))
    source_file = F.col("source_file") if "source_file" in changes.columns else F.lit(None).cast("string")
    return changes.select(
        payload.alias("_v"),
        F.col("kafka_topic"),
        F.col("kafka_partition"),
        F.col("kafka_offset"),
        F.col("kafka_key"),
        _as_time(changes, "kafka_timestamp").alias("kafka_timestamp"),
        _as_time(changes, "ingestion_timestamp").alias("ingestion_timestamp"),
        source_file.alias("source_file"),
    )


def _after(field: str) -> Column:
    return payload_path("_v", "after." + field)


def change_metadata(txid_name: str = "transaction_id") -> list[Column]:
    """The 13 change-metadata columns of a silver row, read from parsed changes."""
    return [
        payload_path("_v", "op").alias("cdc_operation"),
        payload_path("_v", "source.snapshot").alias("snapshot_flag"),
        try_integer(payload_path("_v", "source.lsn")).alias("source_lsn"),
        try_integer(payload_path("_v", "source.txId")).alias(txid_name),
        payload_path("_v", "source.table").alias("source_table"),
        payload_path("_v", "source.schema").alias("source_schema"),
        F.col("kafka_topic"),
        F.col("kafka_partition"),
        F.col("kafka_offset"),
        F.col("kafka_key"),
        F.col("kafka_timestamp"),
        F.col("ingestion_timestamp"),
        F.col("source_file"),
    ]


def customer_changes(changes: DataFrame) -> DataFrame:
    """Every customer change as a typed row, keyless rows included."""
    p = parsed_changes(changes, "customers")
    return p.select(
        try_integer(_after("customer_id")).alias("customer_id"),
        _after("first_name").alias("first_name"),
        _after("last_name").alias("last_name"),
        _after("email").alias("email"),
        _after("phone").alias("phone"),
        try_timestamp(_after("created_at")).alias("created_at"),
        try_timestamp(_after("updated_at")).alias("updated_at"),
        *change_metadata(),
    )


def account_changes(changes: DataFrame) -> DataFrame:
    """Every account change as a typed row, keyless rows included."""
    p = parsed_changes(changes, "accounts")
    return p.select(
        try_integer(_after("account_id")).alias("account_id"),
        try_integer(_after("customer_id")).alias("customer_id"),
        _after("account_type").alias("account_type"),
        _after("account_status").alias("account_status"),
        _after("currency").alias("currency"),
        try_money(_after("balance")).alias("balance"),
        try_timestamp(_after("created_at")).alias("created_at"),
        try_timestamp(_after("updated_at")).alias("updated_at"),
        *change_metadata(),
    )


def stg_transactions(changes: DataFrame) -> DataFrame:
    """Every transaction change as a typed row; repeats and updates are all kept."""
    p = parsed_changes(changes, "transactions")
    return p.select(
        _after("transaction_id").alias("transaction_id"),
        try_integer(_after("account_id")).alias("account_id"),
        _after("transaction_type").alias("transaction_type"),
        try_money(_after("amount")).alias("amount"),
        try_integer(_after("related_account_id")).alias("related_account_id"),
        _after("transaction_status").alias("transaction_status"),
        try_timestamp(_after("transaction_date")).alias("transaction_date"),
        *change_metadata("source_transaction_id"),
    ).where(F.col("transaction_id").isNotNull())


def stg_customers(changes: DataFrame) -> DataFrame:
    """Latest typed row per customer."""
    return latest_per_key(customer_changes(changes), ["customer_id"], desc_nulls_first(*LATEST_ORDER),
                          drop_null_keys=True)


def stg_accounts(changes: DataFrame) -> DataFrame:
    """Latest typed row per account.  Deletes carry no ``after`` and so never remove an account."""
    return latest_per_key(account_changes(changes), ["account_id"], desc_nulls_first(*LATEST_ORDER),
                          drop_null_keys=True)


def latest_transactions(stg: DataFrame) -> DataFrame:
    """One row per transaction id: its latest change by log position."""
    return latest_per_key(stg, ["transaction_id"], desc_nulls_first(*TRANSACTION_ORDER))


def without_deletes(df: DataFrame) -> DataFrame:
    """Rows whose operation is not ``d``; a NULL operation is kept."""
    return df.where(~F.col("cdc_operation").eqNullSafe("d"))
