"""Reports over the gold tables: activity, fraud alerts and history analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import to_ts, zero_fill
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.timeline import versions_at
from tidemark.plans import gold

# Far-future stand-in for an open validity end when ordering or comparing ends.
OPEN_END = "9999-12-31 00:00:00"


def account_hourly_activity(fact: DataFrame) -> DataFrame:
    """Rows and amount per account per clock hour; NULL account or time rows are left out."""
    return gold.hourly_counts(fact).select(
        "account_id", "hour_start", "transactions",
        zero_fill("_amount").cast("decimal(22,2)").alias("total_amount"))


def fraud_alerts_by_account(fact: DataFrame) -> DataFrame:
    """Per account, flagged transaction counts by rule, flagged amount and first/last flagged time."""
    flagged = gold.fraud_monitoring(fact).where(
        F.col("account_id").isNotNull() & (F.col("fraud_flag") != "NORMAL"))
    return flagged.groupBy("account_id").agg(
        F.count(F.when(F.col("fraud_flag") == "HIGH_VALUE", 1)).alias("high_value"),
        F.count(F.when(F.col("fraud_flag") == "HIGH_FREQUENCY", 1)).alias("high_frequency"),
        zero_fill(F.sum("amount")).cast("decimal(22,2)").alias("flagged_amount"),
        F.min("transaction_date").alias("first_flagged"),
        F.max("transaction_date").alias("last_flagged"),
    )


def daily_transaction_volume(fact: DataFrame) -> DataFrame:
    """Count, amount and distinct accounts per (day, type, status, currency); NULLs group together."""
    return fact.groupBy(
        F.to_date("transaction_date").alias("day"), "transaction_type", "transaction_status", "currency",
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        zero_fill(F.sum("amount")).cast("decimal(22,2)").alias("total_amount"),
        F.countDistinct("account_id").alias("accounts"),
    )


def top_accounts_by_volume(fact: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` accounts with the largest gross amount, ranked 1..k (ties broken by account id).

    The top-k is taken with a per-partition bounded sort and a final merge of at
    most ``k`` rows per partition, so no single task sees all accounts.
    """
    totals = fact.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        zero_fill(F.sum("amount")).cast("decimal(22,2)").alias("total_amount"),
        F.count(F.lit(1)).alias("transactions"))
    top = totals.orderBy(F.col("total_amount").desc(), F.col("account_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_amount").desc(), F.col("account_id").asc()))
    return top.select(rank.cast("int").alias("rank_no"), "account_id", "total_amount", "transactions")


def customer_risk_overview(dim_cust: DataFrame, dim_acc: DataFrame, fact: DataFrame) -> DataFrame:
    """Customer summary rows with counts of fraud-flagged transactions per customer."""
    summary = gold.customer_summary(dim_cust, dim_acc, fact)
    flags = gold.fraud_monitoring(fact).where(
        F.col("customer_id").isNotNull() & (F.col("fraud_flag") != "NORMAL")
    ).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_flagged"),
        F.count(F.when(F.col("fraud_flag") == "HIGH_VALUE", 1)).alias("_hv"),
        F.count(F.when(F.col("fraud_flag") == "HIGH_FREQUENCY", 1)).alias("_hf"),
    )
    j = summary.join(flags, "customer_id", "left")
    return j.select(
        "customer_id", "total_accounts", "current_total_balance", "total_transactions",
        zero_fill("_flagged").cast("bigint").alias("flagged"),
        zero_fill("_hv").cast("bigint").alias("high_value"),
        zero_fill("_hf").cast("bigint").alias("high_frequency"),
    )


def dormant_accounts(dim_acc: DataFrame, fact: DataFrame, as_of, window_days: int = 7) -> DataFrame:
    """Current Active accounts with no fact transaction in [as_of - window, as_of]."""
    as_of = to_ts(as_of)
    start = as_of - F.expr(f"INTERVAL {int(window_days)} DAYS")
    accounts = dim_acc.where(F.col("is_current") & (F.col("account_status") == "Active"))
    # One row for each account before the join, so a busy account puts no load on a single task.
    activity = fact.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.max("transaction_date").alias("last_transaction"),
        F.count(F.when(F.col("transaction_date").between(start, as_of), 1)).alias("_recent"))
    return (accounts.join(activity, "account_id", "left").where(F.coalesce("_recent", F.lit(0)) == 0)
            .select("account_id", "customer_id", "balance", "last_transaction"))


# History analysis -----------------------------------------------------------

def history_integrity(history: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys whose type 2 history breaks its laws, one row per (key, problem).

    Overlaps are found with one ordered pass per key instead of comparing pairs:
    a non-empty range overlaps an earlier one when the greatest end before it
    passes its start, and a later one when the next start falls before its end.
    """
    h = history.select(F.col(key).alias("entity_id"), F.col("dbt_valid_from").alias("vf"),
                       F.col("dbt_valid_to").alias("vt"))
    counts = h.groupBy("entity_id").agg(
        F.count(F.when(F.col("vt").isNull(), 1)).alias("many_open"),
        F.count(F.when(F.col("vt") <= F.col("vf"), 1)).alias("reversed"),
        F.count(F.when(F.col("vf").isNull(), 1)).alias("null_start"),
    )
    ranged = h.where(F.col("vf").isNotNull() & (F.col("vt").isNull() | (F.col("vt") > F.col("vf"))))
    ranged = ranged.withColumn("_end", F.coalesce(F.col("vt"), to_ts(OPEN_END)))
    w = Window.partitionBy("entity_id").orderBy("vf", "_end")
    before = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    after = F.lead("vf").over(w)
    involved = ranged.select(
        "entity_id", ((before > F.col("vf")) | (after < F.col("_end"))).alias("_hit"))
    overlap = involved.where("_hit").groupBy("entity_id").agg(F.count(F.lit(1)).alias("rows"))
    problems = counts.select(
        "entity_id",
        F.explode(F.array(
            F.struct(F.lit("many_open").alias("problem"), F.col("many_open").alias("rows")),
            F.struct(F.lit("reversed").alias("problem"), F.col("reversed").alias("rows")),
            F.struct(F.lit("null_start").alias("problem"), F.col("null_start").alias("rows")),
        )).alias("p"),
    ).select("entity_id", "p.problem", "p.rows").where(
        ((F.col("problem") == "many_open") & (F.col("rows") > 1))
        | ((F.col("problem") != "many_open") & (F.col("rows") > 0)))
    out = problems.unionByName(overlap.select("entity_id", F.lit("overlap").alias("problem"), "rows"))
    return out.select(F.lit(table_name).alias("table_name"), "entity_id", "problem",
                      F.col("rows").cast("bigint").alias("rows"))


def point_in_time(history: DataFrame, as_of, columns: list[str]) -> DataFrame:
    """History rows valid at ``as_of``: start at or before it and end after it (or open)."""
    t = to_ts(as_of)
    valid = (F.col("dbt_valid_from") <= t) & (F.col("dbt_valid_to").isNull() | (t < F.col("dbt_valid_to")))
    return history.where(valid).select(*columns)


def account_status_transitions(history: DataFrame) -> DataFrame:
    """Consecutive versions of an account whose status differs (NULL compared as a value)."""
    h = history.where(F.col("dbt_valid_from").isNotNull()).dropDuplicates()
    w = Window.partitionBy("account_id").orderBy(
        F.col("dbt_valid_from").asc_nulls_first(), F.col("updated_at").asc_nulls_first(),
        F.col("source_lsn").asc_nulls_first())
    prev = F.lag("account_status").over(w)
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    t = h.select("account_id", prev.alias("from_status"), F.col("account_status").alias("to_status"),
                 F.col("dbt_valid_from").alias("changed_at"), has_prev.alias("_has_prev"))
    return t.where(F.col("_has_prev") & ~F.col("from_status").eqNullSafe(F.col("to_status"))).drop("_has_prev")


def daily_account_balances(history: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """End-of-day balance and status of each account for each day in [first_day, last_day].

    A version valid at a day's last microsecond covers that day.  Each version is
    expanded into the days it covers inside the range (output-sized work, no
    join against a calendar), then the latest version per (day, account) wins.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    vf, vt = F.col("dbt_valid_from"), F.col("dbt_valid_to")
    lo = F.greatest(F.to_date(vf), first)
    hi = F.when(vt.isNull(), last).otherwise(F.least(F.to_date(vt - F.expr("INTERVAL 1 DAY")), last))
    covered = history.where(vf.isNotNull()).select(
        "account_id", "balance", "account_status", "dbt_valid_from", "updated_at", lo.alias("_lo"),
        hi.alias("_hi"),
    ).where(F.col("_lo") <= F.col("_hi"))
    days = covered.select(
        F.explode(F.sequence("_lo", "_hi")).alias("day"), "account_id", "balance", "account_status",
        "dbt_valid_from", "updated_at")
    best = latest_per_key(days, ["day", "account_id"], [
        F.col("dbt_valid_from").desc_nulls_last(), F.col("updated_at").desc_nulls_last()])
    return best.select("day", "account_id", F.col("balance").cast("decimal(18,2)").alias("balance"),
                       "account_status")


def history_gaps(history: DataFrame, key: str, table_name: str) -> DataFrame:
    """Time between versions of a key that no version covers.

    Versions are ordered by start (NULL starts left out); a gap is reported when every version so far
    ends before the next one starts.  An open version covers everything after its start.
    """
    h = history.where(F.col("dbt_valid_from").isNotNull()).select(
        F.col(key).alias("entity_id"), "dbt_valid_from", F.coalesce("dbt_valid_to", to_ts(OPEN_END)).alias("_end"))
    w = Window.partitionBy("entity_id").orderBy("dbt_valid_from", "_end").rowsBetween(Window.unboundedPreceding, -1)
    t = h.select("entity_id", F.max("_end").over(w).alias("gap_start"), F.col("dbt_valid_from").alias("gap_end"))
    return t.where(F.col("gap_start") < F.col("gap_end")).select(
        F.lit(table_name).alias("table_name"), "entity_id", "gap_start", "gap_end",
        ((F.unix_micros(F.col("gap_end").cast("timestamp")) - F.unix_micros(F.col("gap_start").cast("timestamp")))
         / 1e6).alias("gap_seconds"))


def transactions_with_account_at_time(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact row with its account's owner, status and balance as they were at the transaction's time.

    The fact's own account columns hold what was current when it was loaded.  Of overlapping versions the one started last counts.
    """
    tx = fact.select("transaction_id", "account_id", "transaction_date", "amount")
    found = versions_at(tx, history.select(
        "account_id", "customer_id", "account_type", "account_status", "currency", "balance", "updated_at", "source_lsn",
        "kafka_partition", "kafka_offset", "dbt_valid_from", "dbt_valid_to"), "account_id", "transaction_date", "dbt_valid_from", "dbt_valid_to",
        ties=("updated_at", "source_lsn", "kafka_partition", "kafka_offset"))
    columns = ("customer_id", "account_type", "account_status", "currency", "balance")
    return found.select(*tx.columns, *(F.col(f"version.{c}").alias(c) for c in columns), F.col("version.dbt_valid_from").alias("valid_from"))


def active_customers(fact: DataFrame, windows: dict[str, int] | None = None) -> DataFrame:
    """Distinct customers with a transaction in the 1, 7 and 30 days up to each day, one row per day.

    A customer counts from each active day until the window has passed or the next active day takes over, so a window's
    counts are the running sum of who joins and leaves on each day.  No customer is repeated for every day of a window.
    """
    windows = windows or {"daily_active": 1, "weekly_active": 7, "monthly_active": 30}
    active = fact.where("customer_id is not null and transaction_date is not null").select(
        "customer_id", F.to_date("transaction_date").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    spans = active.withColumn("next", following)
    leaves = lambda days: F.least(F.date_add("day", days), F.col("next"))
    steps = F.array(*[F.struct(day.alias("day"), *[F.lit(step if name == own else 0).alias(name) for name in windows])
                      for own, days in windows.items() for day, step in ((F.col("day"), 1), (leaves(days), -1))])
    changes = spans.select(F.explode(steps).alias("s")).select("s.*").groupBy("day").agg(*[F.sum(name).alias(name) for name in windows])
    # From here on there is one row for each calendar day.
    days = active.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(changes, "day", "left").select("day", *[F.coalesce(F.sum(name).over(running), F.lit(0)).cast("bigint").alias(name) for name in windows])
