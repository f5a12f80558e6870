"""Complete account history from the change log.

Scheduled snapshots see only the row that is current at their time.  The log has every change between them, so
here each change gives a version of its own, and a delete closes the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import parse_payload, payload_path, try_integer, try_money, try_timestamp
from tidemark.operators.timeline import nearest
from tidemark.plans import staging
from tidemark.sources.layers import materialize

#: Order of an account's changes: by log position; copies of a record are equal in all of it.
ORDER = ["source_lsn", "kafka_partition", "kafka_offset"]
STATE = ["account_id", "customer_id", "account_type", "account_status", "currency", "balance", "created_at", "updated_at"]


def _whole(path: str) -> Column:
    text = payload_path("_v", path)
    return F.when(text.rlike("^-?[0-9]+$"), text.try_cast("bigint"))


def account_events(changes: DataFrame) -> DataFrame:
    """Changes that set or delete an account, typed, with their place in the log and the source's commit time.

    ``changes`` are landed or decoded records.  Records without a whole log position and time, or without an account in
    ``after``, ``before`` or the record key, are left out, as are those that neither delete nor carry a row image.
    """
    deleted = payload_path("_v", "op").eqNullSafe("d")
    image = F.try_variant_get("_v", "$.after", "map<string,variant>")
    account = F.coalesce(*(try_integer(payload_path(v, f"{part}account_id")) for v, part in (
        ("_v", "after."), ("_v", "before."), (parse_payload("kafka_key"), ""))))
    typed = {"customer_id": try_integer, "balance": try_money, "created_at": try_timestamp, "updated_at": try_timestamp}
    after = lambda c: typed.get(c, lambda text: text)(payload_path("_v", f"after.{c}"))
    rows = staging.parsed_changes(changes, "accounts").where(deleted | image.isNotNull())
    return rows.select(
        account.alias("account_id"), *[after(c).alias(c) for c in STATE[1:]], deleted.alias("deleted"),
        _whole("source.lsn").alias("source_lsn"), "kafka_partition", "kafka_offset",
        F.timestamp_millis(_whole("source.ts_ms")).cast("timestamp_ntz").alias("committed_at"),
    ).where("account_id is not null and source_lsn is not null and committed_at is not null")


def account_history_from_changes(changes: DataFrame, segments: int = 256) -> DataFrame:
    """One version per change of an account, valid from the change's commit until the next one's.

    A change that repeats the state before it (a retry or a copy) adds nothing, so a version opens exactly where the
    state differs from the previous record's, and ends where the next one opens or a delete comes.  Both need only
    neighbours in the log, which an account with many changes finds in ``segments`` parts of the log.
    """
    events = materialize(account_events(changes), changes.sparkSession, "account-events")
    log = events.agg(F.min("source_lsn").alias("low"), F.max("source_lsn").alias("high")).first()
    low, width = log["low"] or 0, ((log["high"] or 0) - (log["low"] or 0)) // segments + 1
    state = F.struct("deleted", *(F.when(~F.col("deleted"), F.col(c)).alias(c) for c in STATE[1:]))
    events = events.withColumn("segment", F.floor((F.col("source_lsn") - low) / width)).withColumn("state", state)
    steps = nearest(events, "account_id", "segment", ORDER, "state", "before")
    changed = ~F.col("state").eqNullSafe(F.col("before")) & ~(F.col("deleted") & F.col("before").isNull())
    versions = nearest(steps.where(changed), "account_id", "segment", ORDER, "committed_at", "valid_to", following=True)
    return versions.where(~F.col("deleted")).select(*STATE, F.col("committed_at").alias("valid_from"), "valid_to")
