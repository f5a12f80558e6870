"""Hand-written rows for the rules a change-data pipeline must get exactly right.

All rows below are made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import decode_utf8, epoch_to_iso_millis, try_integer, try_money, try_timestamp
from tidemark.operators.dedup import desc_nulls_first, latest_per_key
from tidemark.operators.history import scd2_merge
from tidemark.operators.ranking import global_row_number
from tidemark.plans import gold, ledger, reports, staging

T = dt.datetime


def test_lenient_field_parsing(spark):
    df = spark.createDataFrame([("1.23456789E7",), ("10.005",), ("abc",), ("12.5",), (None,)], "s string")
    rows = df.select(try_money("s").alias("m"), try_integer("s").alias("i")).collect()
    assert [r.m for r in rows] == [Decimal("12345678.90"), Decimal("10.01"), None, Decimal("12.50"), None]
    assert rows[3].i == 13 and rows[2].i is None
    ts = spark.createDataFrame([("2024-01-02T10:15:30+05:00",), ("2025-13-01T00:00:00",), ("1740787201626",)], "s string")
    assert [r[0] for r in ts.select(try_timestamp("s")).collect()] == [T(2024, 1, 2, 10, 15, 30), None, None]


def test_decoding_bytes_and_broker_time(spark):
    df = spark.createDataFrame([(bytearray(b"A\xffB"), T(2025, 3, 1, 0, 0, 3, 237786)), (bytearray(b""), T(1970, 1, 1)),
                                (None, None)], "b binary, t timestamp_ntz")
    rows = df.select(decode_utf8("b").alias("s"), epoch_to_iso_millis("t").alias("iso")).collect()
    assert rows[0].s == "A�B" and rows[1].s is None and rows[2].s is None
    assert rows[0].iso == "2025-03-01T00:00:03.237000+00:00" and rows[1].iso is None


def test_latest_change_wins_with_nulls_first_and_ties(spark):
    rows = [(1, T(2025, 1, 1), 5, 0, 1, "old"), (1, T(2025, 1, 2), 4, 0, 2, "newer time"),
            (2, None, 1, 0, 1, "null time wins"), (2, T(2025, 1, 9), 9, 0, 2, "later time"),
            (3, T(2025, 1, 1), 7, 0, 1, "tie broken by lsn"), (3, T(2025, 1, 1), 6, 0, 2, "lower lsn")]
    df = spark.createDataFrame(rows, "k int, updated_at timestamp_ntz, source_lsn int, kafka_partition int, "
                                     "kafka_offset int, v string").withColumn("ingestion_timestamp", F.lit(None))
    out = {r.k: r.v for r in latest_per_key(df, ["k"], desc_nulls_first(*staging.LATEST_ORDER)).collect()}
    assert out == {1: "newer time", 2: "null time wins", 3: "tie broken by lsn"}


HIST = "k bigint, v string, updated_at timestamp_ntz, dbt_valid_from timestamp_ntz, dbt_valid_to timestamp_ntz"


def test_type2_rules(spark):
    run = "2025-04-02 00:00:00"
    history = spark.createDataFrame([
        (1, "a", T(2025, 1, 1), T(2025, 1, 1), None),          # advanced by the source
        (2, "a", T(2025, 1, 5), T(2025, 1, 5), None),          # same time, other value: no change
        (3, "a", T(2025, 1, 5), T(2025, 1, 5), None),          # leaves the source: closed at run time
        (4, "a", T(2025, 1, 1), T(2025, 1, 1), T(2025, 2, 1)),  # returns with an old time: starts at run time
        (5, "a", T(2025, 1, 1), T(2025, 1, 1), None),          # NULL source time: no change
    ], HIST)
    source = spark.createDataFrame([(1, "b", T(2025, 3, 1)), (2, "b", T(2025, 1, 5)), (4, "b", T(2025, 1, 1)),
                                    (5, "b", None), (6, "new", T(2025, 3, 3))],
                                   "k bigint, v string, updated_at timestamp_ntz")
    out = sorted(tuple(r) for r in scd2_merge(history, source, "k", run).collect())
    r = T(2025, 4, 2)
    assert out == sorted([
        (1, "a", T(2025, 1, 1), T(2025, 1, 1), T(2025, 3, 1)), (1, "b", T(2025, 3, 1), T(2025, 3, 1), None),
        (2, "a", T(2025, 1, 5), T(2025, 1, 5), None),
        (3, "a", T(2025, 1, 5), T(2025, 1, 5), r),
        (4, "a", T(2025, 1, 1), T(2025, 1, 1), T(2025, 2, 1)), (4, "b", T(2025, 1, 1), r, None),
        (5, "a", T(2025, 1, 1), T(2025, 1, 1), None),
        (6, "new", T(2025, 3, 3), T(2025, 3, 3), None),
    ])
    # Replaying the same run changes nothing.
    again = scd2_merge(spark.createDataFrame(out, HIST), source, "k", run)
    assert sorted(tuple(x) for x in again.collect()) == out


def _fact(spark, rows):
    return spark.createDataFrame([
        ("sk" + t, None, t, a, None, "DEPOSIT", "COMPLETED", Decimal(amt), None, d, None, None, ing, T(2025, 1, 1))
        for t, a, amt, d, ing in rows], schemas.TRANSACTION_FACTS)


def _stg(spark, rows):
    return spark.createDataFrame([
        (t, a, "DEPOSIT", Decimal(amt), None, status, d, op, "false", lsn, 1, "transactions", "public",
         "banking.public.transactions", 0, lsn, None, None, ing, None)
        for t, a, amt, status, d, op, lsn, ing in rows], schemas.STG_TRANSACTIONS)


def test_incremental_fact_mark_is_strict(spark):
    mark = T(2025, 3, 10)
    fact = _fact(spark, [("t1", 1, "5.00", T(2025, 3, 1), mark), ("t2", 1, "6.00", T(2025, 3, 1), T(2025, 3, 9))])
    stg = _stg(spark, [
        ("t1", 1, "7.00", "FAILED", T(2025, 3, 1), "u", 10, mark),                # at the mark: ignored
        ("t2", 1, "8.00", "FAILED", T(2025, 3, 1), "u", 11, T(2025, 3, 11)),      # after: replaced
        ("t3", 1, "9.00", "PENDING", T(2025, 3, 1), "c", 12, T(2025, 3, 5)),      # unseen, before: inserted
        ("t4", 1, "1.00", "PENDING", T(2025, 3, 1), "d", 13, T(2025, 3, 12)),     # delete: never staged
    ])
    dim = gold.dim_accounts(spark.createDataFrame([], schemas.ACCOUNT_HISTORY))
    out = {r.transaction_id: r for r in gold.fact_incremental(fact, stg, dim, "2025-04-01 00:00:00").collect()}
    assert set(out) == {"t1", "t2", "t3"}
    assert out["t1"].amount == Decimal("5.00") and out["t2"].transaction_status == "FAILED"
    assert out["t3"].gold_load_timestamp == T(2025, 4, 1) and out["t2"].account_sk is None


def test_fraud_thresholds_and_clock_hours(spark):
    rows = [("v1", 1, "9999.99", T(2025, 1, 1, 3)), ("v2", 2, "10000.00", T(2025, 1, 1, 3))]
    rows += [(f"h{i}", 3, "1.00", T(2025, 1, 1, 5, i)) for i in range(10)]
    rows += [(f"s{i}", 4, "1.00", T(2025, 1, 1, 6, 55) + dt.timedelta(minutes=2 * i)) for i in range(10)]
    rows += [(f"n{i}", 5, "1.00", None) for i in range(10)]
    fact = _fact(spark, [(t, a, amt, d, T(2025, 1, 1)) for t, a, amt, d in rows])
    out = {r.transaction_id: (r.transactions_per_hour, r.fraud_flag) for r in gold.fraud_monitoring(fact).collect()}
    assert out["v1"] == (1, "NORMAL") and out["v2"] == (1, "HIGH_VALUE")
    assert all(out[f"h{i}"] == (10, "HIGH_FREQUENCY") for i in range(10))
    assert all(out[f"s{i}"][1] == "NORMAL" for i in range(10))
    assert all(out[f"n{i}"] == (None, "NORMAL") for i in range(10))


def test_account_without_activity_gets_zeros(spark):
    hist = spark.createDataFrame([(7, 1, "Checking", "Active", "USD", Decimal("3.00"), T(2025, 1, 1), T(2025, 1, 1))
                                  + (None,) * 13 + (T(2025, 1, 1), None)], schemas.ACCOUNT_HISTORY)
    fact = _fact(spark, [("t", 8, "1.00", T(2025, 1, 2), T(2025, 1, 2))])
    r = gold.account_summary(gold.dim_accounts(hist), fact).collect()[0]
    assert (r.total_transactions, r.total_amount, r.avg_transaction, r.last_transaction) == (0, 0, 0, None)


def test_global_row_number_matches_sorting(spark):
    rnd = random.Random(7)
    keys = [f"raw/t/{rnd.randrange(10**6):07d}-{i}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "p string").repartition(7)
    out = {r.p: r.n for r in global_row_number(df, "p", "n").collect()}
    assert out == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_history_overlap_matches_pairwise_check(spark):
    rnd = random.Random(3)
    rows = []
    for key in range(40):
        for _ in range(rnd.randrange(1, 5)):
            start = T(2025, 1, 1) + dt.timedelta(days=rnd.randrange(20))
            end = None if rnd.random() < 0.3 else start + dt.timedelta(days=rnd.randrange(-2, 6))
            rows.append((key, start if rnd.random() > 0.05 else None, end))
    df = spark.createDataFrame(rows, "k bigint, dbt_valid_from timestamp_ntz, dbt_valid_to timestamp_ntz")
    got = {(r.entity_id, r.problem): r.rows for r in reports.history_integrity(df, "k", "x").collect()}
    far = T(9999, 1, 1)
    expected = {}
    for key in range(40):
        mine = [(i, f, t) for i, (k, f, t) in enumerate(rows) if k == key]
        hit = {i for i, f, t in mine for j, g, u in mine
               if i != j and f is not None and g is not None and max(f, g) < min(t or far, u or far)}
        if hit:
            expected[(key, "overlap")] = len(hit)
        if sum(t is None for _, _, t in mine) > 1:
            expected[(key, "many_open")] = sum(t is None for _, _, t in mine)
        rev = sum(t is not None and f is not None and t <= f for _, f, t in mine)
        if rev:
            expected[(key, "reversed")] = rev
        if sum(f is None for _, f, _ in mine):
            expected[(key, "null_start")] = sum(f is None for _, f, _ in mine)
    assert got == expected


def test_statement_running_total_matches_sequential_sum(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        a = rnd.choice([1, 1, 1, 2, 3])
        kind = rnd.choice(["DEPOSIT", "WITHDRAWAL", "TRANSFER"])
        d = T(2025, 3, 1) + dt.timedelta(hours=rnd.randrange(200)) if rnd.random() > 0.05 else None
        rows.append((f"t{i:04d}", a, kind, Decimal(rnd.randrange(1, 10000)) / 100, rnd.choice([1, 2, 3, None]),
                     rnd.choice(["COMPLETED", "COMPLETED", "FAILED"]), d))
    tx = spark.createDataFrame(rows, schemas.BANK_TRANSACTIONS)
    got = sorted((r.account_id, r.transaction_id, r.leg_amount, r.running_total)
                 for r in ledger.account_statement(tx).collect())
    legs = []
    for t, a, kind, amt, rel, status, d in rows:
        if status != "COMPLETED":
            continue
        legs.append((a, d, t, amt if kind == "DEPOSIT" else -amt))
        if kind == "TRANSFER" and rel is not None:
            legs.append((rel, d, t, amt))
    expected = []
    for acc in {leg[0] for leg in legs}:
        total = Decimal(0)
        mine = sorted([x for x in legs if x[0] == acc], key=lambda x: (x[1] is not None, x[1] or T(1, 1, 1), x[2], x[3]))
        for _, d, t, amt in mine:
            total += amt
            expected.append((acc, t, amt, total))
    assert got == sorted(expected)
    balances = {r.account_id: r for r in ledger.ledger_balances(
        spark.createDataFrame([(a, 1, "Checking", Decimal(0), "USD", "Active", None, None) for a in (1, 2, 3)],
                              schemas.BANK_ACCOUNTS), tx).collect()}
    deposits = sum(amt for _, _, kind, amt, _, status, _ in rows if status == "COMPLETED" and kind == "DEPOSIT")
    withdrawals = sum(amt for _, _, kind, amt, _, status, _ in rows if status == "COMPLETED" and kind == "WITHDRAWAL")
    # Every account is present, so a transfer with a recipient moves money without creating or losing any.
    sent_to_nobody = sum(amt for _, _, kind, amt, rel, status, _ in rows
                         if status == "COMPLETED" and kind == "TRANSFER" and rel is None)
    assert sum(b.credits - b.debits for b in balances.values()) == deposits - withdrawals - sent_to_nobody


def test_approximate_percentiles_are_within_rank_bounds(spark, data_dir):
    import math

    from tidemark.jobs import sources
    from tidemark.sources.tables import read_table

    root = f"{data_dir}/sf0.01"
    out = {r.transaction_type: r for r in sources.amount_quantiles_by_type(spark, root).collect()}
    tx = read_table(spark, root, "bank_transactions").where("amount IS NOT NULL").collect()
    for ty, r in out.items():
        amounts = sorted(float(t.amount) for t in tx if t.transaction_type == ty)
        n = len(amounts)
        assert r.transactions == n and r.max_amount == amounts[-1]
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            ranks = [i + 1 for i, a in enumerate(amounts) if a == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


def test_heavy_hitters_against_exact_counts(spark, data_dir):
    from collections import Counter

    from tidemark.jobs import feed
    from tidemark.sources.tables import read_table

    root = f"{data_dir}/sf0.01"
    got = {r.key_text: r.est_messages for r in feed.heavy_hitter_keys(spark, root).collect()}
    rows = read_table(spark, root, "change_messages").select("key").collect()
    n = len(rows)
    exact = Counter(bytes(r.key).decode("utf-8", errors="replace") for r in rows if r.key)
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.005 * n


def test_initial_load_envelopes_round_trip(spark, data_dir):
    """Envelopes built from the source tables parse back to the same rows through staging."""
    from tidemark.jobs import sources
    from tidemark.sources.tables import read_table

    root = f"{data_dir}/sf0.001"
    env = sources.snapshot_to_changes(spark, root).withColumn("kafka_partition", F.lit(0)) \
        .withColumn("kafka_offset", F.monotonically_increasing_id()).withColumn("kafka_timestamp", F.lit(None).cast("string")) \
        .withColumn("ingestion_timestamp", F.lit(None).cast("string")).withColumn("source_file", F.lit(None).cast("string"))
    assert all(r.op == "r" for r in env.select(F.expr("try_variant_get(try_parse_json(payload), '$.op', 'string')")
                                               .alias("op")).collect())
    back = staging.stg_transactions(env).select(*schemas.BANK_TRANSACTIONS.fieldNames())
    src = read_table(spark, root, "bank_transactions")
    back = back.select(*[F.col(c).cast(src.schema[c].dataType) for c in src.columns])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, src.collect()), key=repr)
    accounts = staging.account_changes(env).where("account_id IS NOT NULL").select(*schemas.BANK_ACCOUNTS.fieldNames())
    src = read_table(spark, root, "bank_accounts")
    accounts = accounts.select(*[F.col(c).cast(src.schema[c].dataType) for c in src.columns])
    assert sorted(map(tuple, accounts.collect()), key=repr) == sorted(map(tuple, src.collect()), key=repr)


def test_source_export_writes_the_input_rows(spark, data_dir):
    from tidemark.jobs import sources
    from tidemark.sources.layers import layer_path
    from tidemark.sources.tables import read_table

    root = f"{data_dir}/sf0.001"
    counts = {r.table_name: r.rows_written for r in sources.source_table_export(spark, root).collect()}
    for extract, table, _ in sources.SOURCE_TABLES:
        src = read_table(spark, root, extract)
        written = spark.read.schema(src.schema).parquet(layer_path(spark, "source", table))
        assert counts[table] == src.count()
        assert written.exceptAll(src).count() == 0 and src.exceptAll(written).count() == 0


def _envelope(tid, account, amount, when, lsn):
    """A made-up transaction change record in the broker's layout."""
    import json

    after = {"transaction_id": tid, "account_id": account, "transaction_type": "DEPOSIT", "amount": amount,
             "related_account_id": None, "transaction_status": "COMPLETED",
             "transaction_date": when.isoformat() + "Z"}
    value = {"before": None, "after": after, "source": {"lsn": lsn, "txId": lsn, "snapshot": "false",
                                                        "schema": "public", "table": "transactions"}, "op": "c"}
    return (json.dumps({"transaction_id": tid}).encode(), json.dumps(value).encode(), "banking.public.transactions",
            0, lsn, T(2025, 3, 1, 13), 0)


def test_refresh_is_safe_to_replay(spark, data_dir):
    """Running the end-to-end refresh twice over the same input reports the same steps and checks."""
    from tidemark.jobs import refresh

    root = f"{data_dir}/sf0.001"
    first = sorted(map(tuple, refresh.incremental_refresh(spark, root).collect()), key=repr)
    second = sorted(map(tuple, refresh.incremental_refresh(spark, root).collect()), key=repr)
    assert first == second
    steps = {(r[0], r[1]) for r in first}
    assert ("gold", "fact_transactions") in steps and sum(1 for r in first if r[0] == "check") == 56
    status = [r for r in first if r[0] == "run"][0]
    assert status[2] == sum(1 for r in first if r[0] == "check" and not r[3]) and status[3] == (status[2] == 0)



def test_latest_rows_ignore_input_order_and_repeats(spark, data_dir):
    from tidemark.sources.tables import read_table

    landing = read_table(spark, f"{data_dir}/sf0.001", "landing_records")
    cols = ["account_id", "customer_id", "account_type", "account_status", "currency", "balance", "created_at",
            "updated_at", "source_lsn", "kafka_partition", "kafka_offset"]
    once = staging.stg_accounts(landing).select(*cols)
    shuffled = staging.stg_accounts(landing.unionByName(landing).repartition(7, "kafka_offset")).select(*cols)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, shuffled.collect()), key=repr)


def test_replayed_history_keeps_type2_laws(spark, data_dir):
    from tidemark.jobs import models

    history = models.snapshot_multi_run(spark, f"{data_dir}/sf0.01")
    assert reports.history_integrity(history, "account_id", "accounts").count() == 0
