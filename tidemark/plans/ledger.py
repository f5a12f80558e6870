"""Jobs over the source-table extracts: posting, statements, constraints and initial-load envelopes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import zero_fill

# Money moves only for transactions in this status.
POSTED_STATUS = "COMPLETED"

# Longest text each source column accepts.
MAX_LENGTHS = {
    "customers": {"first_name": 50, "last_name": 50, "email": 100, "phone": 20},
    "accounts": {"currency": 3, "account_type": 20, "account_status": 20},
    "transactions": {"transaction_type": 20, "transaction_status": 20},
}
# Columns the source requires.
REQUIRED = {
    "customers": ["first_name", "last_name", "email"],
    "accounts": ["customer_id", "account_type", "balance", "currency"],
    "transactions": ["account_id", "transaction_type", "amount", "transaction_status"],
}


def posting_legs(transactions: DataFrame, money: str = "decimal(16,2)") -> DataFrame:
    """Signed legs of completed transactions with an amount.

    A deposit credits its account, a withdrawal debits it, and a transfer debits
    the sender and credits the recipient when there is one.  Each row expands to
    at most two legs, so the work is linear in the input.
    """
    t = transactions.where((F.col("transaction_status") == POSTED_STATUS) & F.col("amount").isNotNull())
    amount = F.col("amount").cast(money)
    ty = F.col("transaction_type")
    credit, debit = F.lit("credit"), F.lit("debit")
    first_kind = F.when(ty == "DEPOSIT", credit).when(ty.isin("WITHDRAWAL", "TRANSFER"), debit)
    second_kind = F.when((ty == "TRANSFER") & F.col("related_account_id").isNotNull(), credit)
    legs = F.array(
        F.struct(F.col("account_id").alias("account_id"), first_kind.alias("kind")),
        F.struct(F.col("related_account_id").alias("account_id"), second_kind.alias("kind")),
    )
    t = t.select("transaction_id", "transaction_date", "transaction_type", amount.alias("_amount"),
                 F.explode(legs).alias("leg")).where(F.col("leg.kind").isNotNull())
    signed = F.when(F.col("leg.kind") == "credit", F.col("_amount")).otherwise(-F.col("_amount"))
    return t.select("leg.account_id", "transaction_id", "transaction_date", "transaction_type", "leg.kind",
                    signed.cast(money).alias("leg_amount"))


def ledger_balances(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Opening balance plus credits minus debits of completed transactions, per account row.

    Legs are summed per account with map-side partial aggregation, so an account
    that is party to a large share of all transactions still costs one row per task.
    """
    sums = posting_legs(transactions).groupBy("account_id").agg(
        F.sum(F.when(F.col("kind") == "credit", F.col("leg_amount"))).alias("_cr"),
        F.sum(F.when(F.col("kind") == "debit", -F.col("leg_amount"))).alias("_db"))
    j = accounts.select("account_id", F.col("balance").alias("opening_balance")).join(sums, "account_id", "left")
    credits = zero_fill("_cr").cast("decimal(38,2)")
    debits = zero_fill("_db").cast("decimal(38,2)")
    return j.select("account_id", "opening_balance", credits.alias("credits"), debits.alias("debits"),
                    (F.col("opening_balance") + credits - debits).cast("decimal(38,2)").alias("closing_balance"))


def account_statement(transactions: DataFrame) -> DataFrame:
    """Completed legs per account in time order with a running total.

    The running total is a two-level prefix sum: hour totals are accumulated per
    account first (one row per account and clock hour), then each hour's legs
    are summed in order on top of the preceding hours.  An account that is party
    to a large share of all transactions is thus spread over its hours instead
    of one task; legs without a date form the first bucket.
    """
    legs = posting_legs(transactions)
    bucket = F.coalesce(F.date_trunc("hour", F.col("transaction_date")).cast("timestamp_ntz"),
                        F.lit("0001-01-01 00:00:00").cast("timestamp_ntz"))
    legs = legs.withColumn("_bucket", bucket)
    buckets = legs.groupBy("account_id", "_bucket").agg(F.sum("leg_amount").alias("_bucket_total"))
    before = F.sum("_bucket_total").over(
        Window.partitionBy("account_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    buckets = buckets.select("account_id", "_bucket", zero_fill(before).alias("_carry"))
    w = Window.partitionBy("account_id", "_bucket").orderBy(
        F.col("transaction_date").asc_nulls_first(), F.col("transaction_id").asc_nulls_first(),
        F.col("leg_amount").asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = legs.withColumn("_within", F.sum("leg_amount").over(w))
    j = within.join(buckets, ["account_id", "_bucket"])
    return j.select("account_id", "transaction_id", "transaction_date", "transaction_type",
                    F.col("leg_amount").cast("decimal(16,2)").alias("leg_amount"),
                    (F.col("_carry") + F.col("_within")).cast("decimal(38,2)").alias("running_total"))


def transfer_flows(transactions: DataFrame) -> DataFrame:
    """Transfer count, completed amount and first/last time per (sender, recipient)."""
    t = transactions.where((F.col("transaction_type") == "TRANSFER") & F.col("account_id").isNotNull()
                           & F.col("related_account_id").isNotNull())
    return t.groupBy(F.col("account_id").alias("from_account"), F.col("related_account_id").alias("to_account")).agg(
        F.count(F.lit(1)).alias("transfers"),
        zero_fill(F.sum(F.when(F.col("transaction_status") == POSTED_STATUS, F.col("amount"))))
        .cast("decimal(25,2)").alias("completed_amount"),
        F.min("transaction_date").alias("first_at"),
        F.max("transaction_date").alias("last_at"),
    )


def _violations(df: DataFrame, table: str, key: str, rule: str, cond: Column) -> DataFrame:
    return df.where(cond).select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                                 F.lit(rule).alias("rule"))


def source_constraint_violations(customers: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Rows of the source extracts that break keys, required columns, lengths, references or ranges.

    Reference checks first reduce the child side to its distinct values (partial
    aggregation), anti-join those with the parent keys, and only then pick the
    offending rows, so a hot key never crowds one join task.
    """
    tables = {"customers": (customers, "customer_id"), "accounts": (accounts, "account_id"),
              "transactions": (transactions, "transaction_id")}
    out = []
    for name, (df, key) in tables.items():
        dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        out.append(dup.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                              F.lit("duplicate_key").alias("rule")))
        out.append(_violations(df, name, key, "required",
                               reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED[name]])))
        out.append(_violations(df, name, key, "too_long", reduce(
            lambda a, b: a | b, [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in MAX_LENGTHS[name].items()])))
    shared = customers.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.count(F.lit(1)).alias("_n")).where("_n > 1").select("email")
    out.append(_violations(customers.join(shared, "email", "left_semi"), "customers", "customer_id",
                           "duplicate_email", F.lit(True)))

    def missing(child: DataFrame, col: str, parent: DataFrame, pcol: str) -> DataFrame:
        values = child.where(F.col(col).isNotNull()).select(F.col(col).alias("_v")).distinct()
        absent = values.join(parent.select(F.col(pcol).alias("_v")), "_v", "left_anti")
        return child.join(absent, child[col] == absent["_v"], "left_semi")

    out.append(_violations(missing(accounts, "customer_id", customers, "customer_id"), "accounts", "account_id",
                           "missing_customer", F.lit(True)))
    out.append(_violations(missing(transactions, "account_id", accounts, "account_id"), "transactions",
                           "transaction_id", "missing_account", F.lit(True)))
    out.append(_violations(missing(transactions, "related_account_id", accounts, "account_id"), "transactions",
                           "transaction_id", "missing_account", F.lit(True)))
    out.append(_violations(accounts, "accounts", "account_id", "negative_balance", F.col("balance") < 0))
    out.append(_violations(transactions, "transactions", "transaction_id", "non_positive_amount",
                           F.col("amount") <= 0))
    return reduce(lambda a, b: a.unionByName(b), out).distinct()


# Initial-load envelopes -----------------------------------------------------

# JSON options for row images: keep NULL members, and write times as ISO text with
# six fractional digits and a trailing Z.
ENVELOPE_JSON = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def snapshot_to_changes(df: DataFrame, table: str, key: str, topic_prefix: str = "banking.public") -> DataFrame:
    """Each row as an initial-load (``op = r``) change envelope with its record key."""
    after = F.struct(*[F.col(c) for c in df.columns])
    source = F.struct(F.lit("true").alias("snapshot"), F.lit("public").alias("schema"), F.lit(table).alias("table"))
    envelope = F.struct(F.lit(None).cast("string").alias("before"), after.alias("after"), source.alias("source"),
                        F.lit("r").alias("op"))
    return df.select(
        F.lit(f"{topic_prefix}.{table}").alias("kafka_topic"),
        F.to_json(F.struct(F.col(key).alias(key)), ENVELOPE_JSON).alias("kafka_key"),
        F.to_json(envelope, ENVELOPE_JSON).alias("payload"),
    )


def distinct_accounts_daily(transactions: DataFrame) -> DataFrame:
    """Transactions and distinct accounts per day.

    Distinct accounts are counted exactly, through a two-level aggregation that
    Spark partially aggregates on the map side; this also meets any relative
    error bound an estimate would have to satisfy.
    """
    t = transactions.where(F.col("transaction_date").isNotNull())
    return t.groupBy(F.to_date("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.countDistinct("account_id").alias("active_accounts"))


def amount_quantiles_by_type(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50/90/99th percentile amounts per transaction type, and the exact maximum."""
    t = transactions.where(F.col("amount").isNotNull()).select(
        "transaction_type", F.col("amount").cast("double").alias("_a"))
    g = t.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.percentile_approx("_a", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max("_a").alias("max_amount"))
    return g.select("transaction_type", "transactions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"), "max_amount")
