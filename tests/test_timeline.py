"""Lookups along a key's time, against plain loops.  All rows are made up for the tests."""

import datetime as dt
import json
import random
from decimal import Decimal, InvalidOperation, ROUND_HALF_UP

import pytest

from tidemark.jobs import feed
from tidemark.operators.timeline import nearest, versions_at

START = dt.datetime(2025, 3, 1)
minutes = lambda n: None if n is None else START + dt.timedelta(minutes=n)


def test_neighbours_are_found_across_segments(spark):
    rng = random.Random(2)
    rows = [(k, n, rng.choice([None, n])) for k in range(4) for n in rng.sample(range(200), 40)]
    df = spark.createDataFrame([(k, n, n // 20, v) for k, n, v in rows], "k int, n int, segment int, v int")
    for following in (False, True):
        got = {(r.k, r.n): r.near for r in nearest(df, "k", "segment", ["n"], "v", "near", following).collect()}
        for k, n, _ in rows:
            others = [v for j, m, v in rows if j == k and v is not None and (m > n if following else m < n)]
            assert got[k, n] == (min(others, default=None) if following else max(others, default=None))


@pytest.mark.parametrize("shape", ["clean", "overlapping", "nested"])
def test_events_get_the_version_valid_at_their_time(spark, shape):
    rng = random.Random(shape)
    versions = [(None, 1, None, 0), (1, None, None, 0)]
    for key in range(5):
        at = 0
        for n in range(4 if shape == "nested" else 12):
            length = rng.randint(1, 90)
            end = {"clean": at + length, "overlapping": rng.choice([None, at + length, at + 3 * length, at]), "nested": 1400 - 100 * n}[shape]
            versions.append((key, at, end, n))
            at += rng.choice([length, length, length + 40]) if shape == "clean" else rng.choice([0, 30, length])
    events = [(i, rng.choice([None, *range(7)]), rng.choice([None, *range(-5, 1500, 5)])) for i in range(400)] + [(0, 1, 5), (0, 1, 5)]
    v = spark.createDataFrame([(k, minutes(a), minutes(b), n) for k, a, b, n in versions], "k int, valid_from timestamp_ntz, valid_to timestamp_ntz, n int")
    e = spark.createDataFrame([(i, k, minutes(t)) for i, k, t in events], "i int, key_of int, at timestamp_ntz").withColumnRenamed("key_of", "k")
    got = [(r.i, r.version.n if r.version else -1) for r in versions_at(e, v, "k", "at", "valid_from", "valid_to", ("n",)).collect()]
    expected = []
    for i, k, t in events:
        valid = [(a, n) for j, a, b, n in versions if k is not None and t is not None and j == k and a is not None and a <= t and (b is None or b > t)]
        expected.append((i, max(valid)[1] if valid else -1))
    assert sorted(got) == sorted(expected)


def _number(value, places):
    try:
        return None if value is None or isinstance(value, bool) else Decimal(str(value)).quantize(Decimal(places), ROUND_HALF_UP)
    except InvalidOperation:
        return None


def _time(text):
    try:
        return dt.datetime.fromisoformat(str(text).replace("Z", "")) if text else None
    except ValueError:
        return None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_account_history_equals_reading_the_log_in_order(spark, data_dir, scale):
    records = []
    loads = lambda raw: json.loads(bytes(raw).decode("utf-8", "replace"))
    for r in spark.read.parquet(f"{data_dir}/{scale}/change_messages.parquet").where("topic = 'banking.public.accounts' and value is not null").collect():
        try:
            v = loads(r.value)
        except ValueError:
            continue
        source, after = (v.get("source") or {}), v.get("after")
        if not isinstance(source.get("lsn"), int) or not isinstance(source.get("ts_ms"), int):
            continue
        key = loads(r.key) if r.key else {}
        account = next((i for i in ((x or {}).get("account_id") for x in (after, v.get("before"), key)) if i is not None), None)
        if account is None:
            continue
        state = after and (account, after.get("customer_id"), after.get("account_type"), after.get("account_status"), after.get("currency"),
                           _number(after.get("balance"), "0.01"), _time(after.get("created_at")), _time(after.get("updated_at")))
        records.append((account, source["lsn"], r.partition, r.offset, v.get("op") == "d", state, START.fromtimestamp(source["ts_ms"] / 1000, dt.timezone.utc).replace(tzinfo=None)))
    expected, current = [], {}
    for account, *_, deleted, state, at in sorted(records, key=lambda x: x[:4]):
        now = current.get(account)
        if deleted or (state and (now is None or now[0] != state)):
            if now:
                expected.append((*now[0], now[1], at))
            current[account] = None if deleted else (state, at)
    expected += [(*now[0], now[1], None) for now in current.values() if now]
    got = [tuple(r) for r in feed.account_history_from_changes(spark, f"{data_dir}/{scale}").collect()]
    assert len(got) > 100 and sorted(map(str, got)) == sorted(map(str, expected))
