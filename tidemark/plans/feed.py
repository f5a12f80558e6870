"""Change-feed jobs: decoding broker records and monitoring the landed feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import (
    decode_utf8, epoch_to_iso_millis, parse_payload, payload_path, to_ts, topic_table, try_integer,
    try_timestamp,
)
from tidemark.operators.dedup import desc_nulls_first, latest_per_key
from tidemark.plans import staging
from tidemark.plans.ledger import posting_legs

# Row-image fields each source table declares.
DECLARED_FIELDS = {
    "customers": ["customer_id", "first_name", "last_name", "email", "phone", "created_at", "updated_at"],
    "accounts": ["account_id", "customer_id", "account_type", "balance", "currency", "account_status",
                 "created_at", "updated_at"],
    "transactions": ["transaction_id", "account_id", "transaction_type", "amount", "related_account_id",
                     "transaction_status", "transaction_date"],
}


def decode_change_records(messages: DataFrame, ingestion_timestamp: Column | None = None) -> DataFrame:
    """Broker records in landing-row layout.

    Key and value bytes become text (invalid UTF-8 replaced, NULL or empty gives
    NULL, the row is kept); broker time becomes ISO UTC text with milliseconds,
    NULL at the epoch start.  ``ingestion_timestamp`` is the landing time column
    to attach (NULL when not given).
    """
    ing = ingestion_timestamp if ingestion_timestamp is not None else F.lit(None).cast("string")
    return messages.select(
        ing.alias("ingestion_timestamp"),
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        decode_utf8("key").alias("kafka_key"),
        epoch_to_iso_millis("timestamp").alias("kafka_timestamp"),
        decode_utf8("value").alias("payload"),
        F.lit(None).cast("string").alias("source_file"),
    )


def _entity_key(v: Column, topic: Column) -> Column:
    return (
        F.when(topic.endswith(".customers"), try_integer(payload_path(v, "after.customer_id")).cast("string"))
        .when(topic.endswith(".accounts"), try_integer(payload_path(v, "after.account_id")).cast("string"))
        .when(topic.endswith(".transactions"), payload_path(v, "after.transaction_id"))
    )


def keyless_change_quarantine(landing: DataFrame) -> DataFrame:
    """Landed records that yield no business key, with the first reason that applies."""
    p = landing.select("*", staging.evaluated_once(parse_payload("payload")).alias("_v"))
    topic = F.col("kafka_topic")
    known = topic.endswith(".customers") | topic.endswith(".accounts") | topic.endswith(".transactions")
    op = payload_path("_v", "op")
    key = _entity_key(F.col("_v"), topic)
    reason = (
        F.when(F.col("payload").isNull(), "no_payload")
        .when(F.col("_v").isNull(), "bad_json")
        .when(~known, "unknown_topic")
        .when(op == "d", "delete")
        .otherwise("no_key")
    )
    return p.where(key.isNull() | ~known).select(
        "source_file", "kafka_topic", "kafka_partition", "kafka_offset", "kafka_key", op.alias("op"),
        reason.alias("reason"))


def redelivery_report(landing: DataFrame) -> DataFrame:
    """Broker records landed more than once, with copies, files, landing times and payload equality.

    Payload equality is decided on a 128-bit digest of each copy's text, so the
    shuffle carries 32 characters per record instead of whole payloads.
    """
    ing = try_timestamp("ingestion_timestamp")
    digest = F.md5(F.col("payload"))
    g = landing.groupBy("kafka_topic", "kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("source_file").alias("files"),
        F.min(ing).alias("first_ingested"),
        F.max(ing).alias("last_ingested"),
        F.count(F.when(F.col("payload").isNull(), 1)).alias("_nulls"),
        F.min(digest).alias("_lo"),
        F.max(digest).alias("_hi"),
    ).where("copies > 1")
    same = (F.col("_nulls") == F.col("copies")) | ((F.col("_nulls") == 0) & (F.col("_lo") == F.col("_hi")))
    return g.select("kafka_topic", "kafka_partition", "kafka_offset", "copies", "files", "first_ingested",
                    "last_ingested", same.alias("same_payload"))


def change_volume_hourly(landing: DataFrame) -> DataFrame:
    """Landed records per table and flush hour, split by operation."""
    op = payload_path(parse_payload("payload"), "op")
    hour = F.make_timestamp_ntz(F.col("year"), F.col("month"), F.col("day"), F.col("hour"), F.lit(0), F.lit(0))
    t = landing.select(topic_table("kafka_topic").alias("table_name"), hour.alias("hour_start"),
                       "source_file", op.alias("_op"))
    g = t.groupBy("table_name", "hour_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("source_file").alias("files"),
        *[F.count(F.when(F.col("_op") == code, 1)).alias(name)
          for code, name in [("c", "creates"), ("u", "updates"), ("d", "deletes"), ("r", "reads")]],
    )
    return g.withColumn("other", F.col("records") - F.col("creates") - F.col("updates") - F.col("deletes")
                        - F.col("reads"))


def ingestion_lag_quantiles(landing: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50/95/99th percentiles of landing lag per table and landing day.

    ``percentile_approx`` keeps a bounded sketch per group, so a busy table-day
    costs no more memory than a quiet one; rank error is at most 1/accuracy.
    """
    ing, kts = try_timestamp("ingestion_timestamp"), try_timestamp("kafka_timestamp")
    t = landing.select(
        topic_table("kafka_topic").alias("table_name"), F.to_date(ing).alias("day"),
        ((F.unix_micros(ing.cast("timestamp")) - F.unix_micros(kts.cast("timestamp"))) / 1e6).alias("lag"),
    ).where(F.col("lag").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    g = t.groupBy("table_name", "day").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"),
                                           F.max("lag").alias("max_lag"))
    return g.select("table_name", "day", "records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99"), "max_lag")


def current_accounts_applying_deletes(landing: DataFrame) -> DataFrame:
    """Latest account rows where a source delete removes the account.

    The key comes from ``after``, else ``before``, else the record key; the
    latest record is chosen by log position first, since a delete has no
    ``updated_at``.
    """
    p = staging.parsed_changes(landing, "accounts")
    key = F.coalesce(
        try_integer(payload_path("_v", "after.account_id")),
        try_integer(payload_path("_v", "before.account_id")),
        try_integer(payload_path(parse_payload("kafka_key"), "account_id")),
    )
    rows = p.select(
        key.alias("account_id"),
        try_integer(payload_path("_v", "after.customer_id")).alias("customer_id"),
        payload_path("_v", "after.account_type").alias("account_type"),
        payload_path("_v", "after.account_status").alias("account_status"),
        payload_path("_v", "after.currency").alias("currency"),
        payload_path("_v", "after.balance").try_cast("decimal(18,2)").alias("balance"),
        try_timestamp(payload_path("_v", "after.created_at")).alias("created_at"),
        try_timestamp(payload_path("_v", "after.updated_at")).alias("updated_at"),
        payload_path("_v", "op").alias("_op"),
        try_integer(payload_path("_v", "source.lsn")).alias("source_lsn"),
        "kafka_partition", "kafka_offset", "ingestion_timestamp",
    )
    latest = latest_per_key(rows, ["account_id"], desc_nulls_first(
        "source_lsn", "updated_at", "kafka_partition", "kafka_offset", "ingestion_timestamp"), drop_null_keys=True)
    return latest.where(~F.col("_op").eqNullSafe("d")).select(
        "account_id", "customer_id", "account_type", "account_status", "currency", "balance", "created_at",
        "updated_at")


def customer_of_record() -> Column:
    """Customer of a parsed customer change: from ``after``, else ``before``, else the record key."""
    return F.coalesce(
        try_integer(payload_path("_v", "after.customer_id")),
        try_integer(payload_path("_v", "before.customer_id")),
        try_integer(payload_path(parse_payload("kafka_key"), "customer_id")),
    )


def latest_customer_records(landing: DataFrame) -> DataFrame:
    """Each customer's latest change by log position, with its operation.

    Only records whose payload is a JSON object count: a tombstone or a broken payload neither removes nor revives a customer.
    """
    p = staging.parsed_changes(landing, "customers").where(F.try_variant_get("_v", "$", "map<string,variant>").isNotNull())
    rows = p.select(
        customer_of_record().alias("customer_id"),
        *[payload_path("_v", f"after.{c}").alias(c) for c in ("first_name", "last_name", "email", "phone")],
        try_timestamp(payload_path("_v", "after.created_at")).alias("created_at"),
        try_timestamp(payload_path("_v", "after.updated_at")).alias("updated_at"),
        payload_path("_v", "op").alias("operation"),
        try_integer(payload_path("_v", "source.lsn")).alias("source_lsn"),
        "kafka_partition", "kafka_offset", "ingestion_timestamp",
    )
    return latest_per_key(rows, ["customer_id"], desc_nulls_first(
        "source_lsn", "updated_at", "kafka_partition", "kafka_offset", "ingestion_timestamp"), drop_null_keys=True)


def current_customers_applying_deletes(landing: DataFrame) -> DataFrame:
    """Latest customer rows where a source delete removes the customer."""
    return latest_customer_records(landing).where(~F.col("operation").eqNullSafe("d")).select(
        "customer_id", "first_name", "last_name", "email", "phone", "created_at", "updated_at")


def _ordering_key(*names: str) -> Column:
    """Struct that sorts ascending with NULLs first on each column."""
    parts = []
    for n in names:
        parts += [F.col(n).isNotNull(), F.col(n)]
    return F.struct(*parts)


def transaction_status_changes(stg_tx: DataFrame) -> DataFrame:
    """Transactions with at least two distinct landed statuses: first, latest and number of changes."""
    w = Window.partitionBy("transaction_id").orderBy(
        *[F.col(c).asc_nulls_first() for c in staging.TRANSACTION_ORDER])
    prev = F.last("transaction_status", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    s = stg_tx.select(
        "transaction_id", "transaction_status", "kafka_timestamp",
        F.when(F.col("transaction_status").isNotNull(), _ordering_key(*staging.TRANSACTION_ORDER)).alias("_ord"),
        (F.col("transaction_status").isNotNull() & prev.isNotNull()
         & (F.col("transaction_status") != prev)).alias("_changed"),
    )
    g = s.groupBy("transaction_id").agg(
        F.min("transaction_status").alias("_lo"), F.max("transaction_status").alias("_hi"),
        F.min_by("transaction_status", "_ord").alias("first_status"),
        F.max_by("transaction_status", "_ord").alias("latest_status"),
        F.count(F.when(F.col("_changed"), 1)).alias("changes"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    return g.where(F.col("_lo") != F.col("_hi")).drop("_lo", "_hi")


def schema_drift_report(landing: DataFrame) -> DataFrame:
    """Row-image fields of landed records that their table's declared schema lacks."""
    v = parse_payload("payload")
    table = topic_table("kafka_topic")
    fields = F.map_keys(F.try_variant_get(v, "$.after", "map<string,variant>"))
    t = landing.select(table.alias("table_name"), try_timestamp("kafka_timestamp").alias("_ts"),
                       F.explode(fields).alias("field_name"))
    declared = F.create_map(*[x for name, cols in DECLARED_FIELDS.items()
                              for x in (F.lit(name), F.array(*[F.lit(c) for c in cols]))])
    t = t.where(declared[F.col("table_name")].isNotNull()
                & ~F.array_contains(declared[F.col("table_name")], F.col("field_name")))
    return t.groupBy("table_name", "field_name").agg(
        F.count(F.lit(1)).alias("records"), F.min("_ts").alias("first_seen"), F.max("_ts").alias("last_seen"))


def deleted_entities_report(landing: DataFrame) -> DataFrame:
    """Customers and accounts with source deletes, and whether they still appear current.

    One pass over the landed rows: each row contributes its row-image key (the
    key the current-state tables keep) and, for a delete, its deleted key; both
    are folded per (table, key) in one partially aggregated group-by.
    """
    frames = []
    for table, key in [("customers", "customer_id"), ("accounts", "account_id")]:
        p = staging.parsed_changes(landing, table)
        deleted = F.when(payload_path("_v", "op") == "d", F.coalesce(
            try_integer(payload_path("_v", f"before.{key}")),
            try_integer(payload_path(parse_payload("kafka_key"), key))))
        ts = F.timestamp_millis(try_integer(payload_path("_v", "source.ts_ms"))).cast("timestamp_ntz")
        keys = F.array(
            F.struct(try_integer(payload_path("_v", f"after.{key}")).alias("entity_id"),
                     F.lit(False).alias("is_delete"), F.lit(None).cast("timestamp_ntz").alias("ts")),
            F.struct(deleted.alias("entity_id"), F.lit(True).alias("is_delete"), ts.alias("ts")),
        )
        frames.append(p.select(F.lit(table).alias("table_name"), F.explode(keys).alias("k"))
                      .select("table_name", "k.*").where(F.col("entity_id").isNotNull()))
    rows = frames[0].unionByName(frames[1])
    g = rows.groupBy("table_name", "entity_id").agg(
        F.count(F.when(F.col("is_delete"), 1)).alias("deletes"),
        F.max(F.when(F.col("is_delete"), F.col("ts"))).alias("deleted_at"),
        F.max((~F.col("is_delete")).cast("int")).alias("_current"))
    return g.where("deletes > 0").select("table_name", "entity_id", "deletes", "deleted_at",
                                         (F.col("_current") == 1).alias("still_current"))


def stale_pending_transactions(stg_tx: DataFrame, as_of, max_age_hours: float = 24) -> DataFrame:
    """Transactions whose latest landed status is PENDING and whose date is older than ``max_age``."""
    as_of = to_ts(as_of)
    latest = staging.latest_transactions(stg_tx)
    cutoff = as_of - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(max_age_hours) * 3600))
    age_micros = F.unix_micros(as_of.cast("timestamp")) - F.unix_micros(F.col("transaction_date").cast("timestamp"))
    hours = age_micros / 3.6e9
    return latest.where((F.col("transaction_status") == "PENDING") & F.col("transaction_date").isNotNull()
                        & (F.col("transaction_date") <= cutoff)).select(
        "transaction_id", "account_id", "amount", "transaction_date", hours.alias("pending_hours"))


# Broker-side monitoring -----------------------------------------------------

def late_arriving_transactions(messages: DataFrame, max_delay_seconds: float = 3600) -> DataFrame:
    """Transaction records whose broker time trails the transaction date by more than ``max_delay``."""
    m = messages.where(F.col("topic") == "banking.public.transactions").select(
        "timestamp", "partition", "offset", staging.evaluated_once(parse_payload(decode_utf8("value"))).alias("_v"))
    t = m.select(
        payload_path("_v", "after.transaction_id").alias("transaction_id"),
        try_integer(payload_path("_v", "after.account_id")).alias("account_id"),
        try_timestamp(payload_path("_v", "after.transaction_date")).alias("transaction_date"),
        F.col("timestamp").alias("broker_time"),
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
    ).where(F.col("transaction_id").isNotNull() & F.col("transaction_date").isNotNull()
            & (F.unix_micros(F.col("broker_time").cast("timestamp")) != 0))
    delay = (F.unix_micros(F.col("broker_time").cast("timestamp"))
             - F.unix_micros(F.col("transaction_date").cast("timestamp"))) / 1e6
    return t.withColumn("delay_seconds", delay).where(F.col("delay_seconds") > max_delay_seconds).select(
        "transaction_id", "account_id", "transaction_date", "broker_time", "delay_seconds", "kafka_partition",
        "kafka_offset")


def unlanded_messages(messages: DataFrame, landing: DataFrame) -> DataFrame:
    """Broker records at or before their topic's landed mark that no landing row holds.

    The marks have one row per topic, so they go to the messages.  Message texts stay behind: only whether there is one is joined.
    """
    marks = landing.groupBy(F.col("kafka_topic").alias("topic")).agg(
        F.max(try_timestamp("kafka_timestamp")).alias("_mark")).where(F.col("_mark").isNotNull())
    has_value = F.col("value").isNotNull() & (F.length("value") > 0)
    m = messages.select("topic", "partition", "offset", F.col("timestamp").alias("broker_time"), has_value.alias("has_value"))
    m = m.join(F.broadcast(marks), "topic").where(
        F.date_trunc("millisecond", F.col("broker_time")).cast("timestamp_ntz") <= F.col("_mark"))
    landed = landing.select(F.col("kafka_topic").alias("topic"), F.col("kafka_partition").alias("partition"),
                            F.col("kafka_offset").alias("offset"))
    return m.join(landed, ["topic", "partition", "offset"], "left_anti").select(
        "topic", "partition", "offset", "broker_time", "has_value")


def consumer_offset_lag(messages: DataFrame, landing: DataFrame) -> DataFrame:
    """Per topic partition: newest broker and landed offsets and records not yet landed.

    Landed maxima have one row per topic partition.
    """
    landed = landing.groupBy(F.col("kafka_topic").alias("topic"), F.col("kafka_partition").alias("partition")).agg(
        F.max("kafka_offset").alias("landed_max_offset"))
    j = messages.select("topic", "partition", "offset").join(landed, ["topic", "partition"], "left")
    behind = F.col("landed_max_offset").isNull() | (F.col("offset") > F.col("landed_max_offset"))
    return j.groupBy("topic", "partition").agg(
        F.max("offset").alias("broker_max_offset"),
        F.max("landed_max_offset").alias("landed_max_offset"),
        F.count(F.when(behind, 1)).alias("unlanded_records"),
    )


def account_state_as_of(messages: DataFrame, as_of) -> DataFrame:
    """Latest account state among records the broker had received by ``as_of``."""
    received = messages.where(F.col("timestamp") <= to_ts(as_of))
    stg = staging.stg_accounts(decode_change_records(received))
    return stg.select("account_id", "customer_id", "account_type", "account_status", "currency", "balance",
                      "updated_at", "kafka_partition", "kafka_offset")


def balance_reconciliation(messages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts whose latest fed balance differs from the source extract, or that one side lacks."""
    feed = staging.stg_accounts(decode_change_records(messages)).select(
        "account_id", F.col("balance").alias("feed_balance"))
    src = accounts.select("account_id", F.col("balance").alias("source_balance"), F.lit(True).alias("_src"))
    j = feed.withColumn("_feed", F.lit(True)).join(src, "account_id", "full_outer")
    status = (
        F.when(F.col("_feed").isNull(), "missing_in_feed")
        .when(F.col("_src").isNull(), "missing_in_source")
        .when(~F.col("feed_balance").eqNullSafe(F.col("source_balance")), "balance_mismatch")
    )
    return j.select("account_id", status.alias("status"), "feed_balance", "source_balance").where(
        F.col("status").isNotNull())


def heavy_hitter_keys(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Record keys carrying at least ``share`` of all change records, with their counts.

    Counting is a hash aggregation with map-side partial counts, so a hot key is
    combined on every executor before the shuffle and costs one row per task.
    """
    keyed = messages.select(decode_utf8("key").alias("key_text"), "topic")
    total = messages.select(F.count(F.lit(1))).scalar()
    counts = keyed.where(F.col("key_text").isNotNull()).groupBy("key_text").agg(
        F.count(F.lit(1)).alias("est_messages"), F.max("topic").alias("topic"))
    return counts.where(F.col("est_messages") >= total * share).select("key_text", "topic", "est_messages")


def fact_stale_statuses(fact: DataFrame, stg_tx: DataFrame) -> DataFrame:
    """Fact transactions whose status differs from the latest landed status of that transaction.

    Incremental loads ignore an update that lands at or before the fact's
    high-water mark, so such rows keep an older status; this lists them.  The
    latest change per transaction is picked with a partial group limit before
    the shuffle, then joined to the fact by transaction id.
    """
    latest = staging.latest_transactions(staging.without_deletes(stg_tx)).select(
        "transaction_id", F.col("transaction_status").alias("landed_status"),
        F.col("ingestion_timestamp").alias("landed_at"))
    j = fact.select("transaction_id", "account_id", F.col("transaction_status").alias("fact_status"),
                    F.col("ingestion_timestamp").alias("fact_ingested_at")).join(latest, "transaction_id")
    return j.where(~F.col("fact_status").eqNullSafe(F.col("landed_status")))


def unexplained_balance_changes(changes: DataFrame) -> DataFrame:
    """Accounts whose balance in the change feed moved by another amount than their completed transactions.

    The opening balance is that of the first load or insert, which already holds the transactions loaded with it.  Sums and
    first and last balances are taken before anything is joined, so a busy account costs one row a task.
    """
    accounts = staging.account_changes(changes).where("account_id is not null and balance is not null and source_lsn is not null")
    place = F.struct("source_lsn", "kafka_partition", "kafka_offset")
    balances = accounts.groupBy("account_id").agg(
        F.min_by("balance", F.when(F.col("cdc_operation").isin("r", "c"), place)).alias("opening_balance"),
        F.max_by("balance", place).alias("latest_balance")).where("opening_balance is not null")
    staged = staging.stg_transactions(changes)
    loaded = staged.where("cdc_operation = 'r'").select("transaction_id").distinct()
    posted = staging.latest_transactions(staging.without_deletes(staged)).join(loaded, "transaction_id", "left_anti")
    sums = posting_legs(posted, "decimal(18,2)").groupBy("account_id").agg(F.sum("leg_amount").alias("posted"))
    amount = F.coalesce("posted", F.lit(0)).cast("decimal(38,2)")
    moved = (F.col("latest_balance") - F.col("opening_balance")).cast("decimal(38,2)")
    return balances.join(sums, "account_id", "left").select(
        "account_id", "opening_balance", "latest_balance", amount.alias("posted_amount"),
        (moved - amount).cast("decimal(38,2)").alias("difference")).where("difference <> 0")
