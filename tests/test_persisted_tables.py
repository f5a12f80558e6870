"""Tables that jobs persist, read back after several runs over rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from tidemark import schemas
from tidemark.jobs import models
from tidemark.plans import gold, reports
from tidemark.session import scratch_dir
from tidemark.sources.day_tables import changed_days, days_holding, read_days, write_days

SCHEMA = schemas.TABLES["transaction_facts"]


def _fact(spark, rows):
    """Fact rows of (id, day of March or None, amount)."""
    full = []
    for key, day, amount in rows:
        values = {"transaction_sk": key, "transaction_id": key, "account_id": 1, "amount": Decimal(amount),
                  "transaction_date": day and dt.datetime(2025, 3, day, 12), "ingestion_timestamp": dt.datetime(2025, 3, 20),
                  "gold_load_timestamp": dt.datetime(2025, 3, 20)}
        full.append(tuple(values.get(f) for f in SCHEMA.fieldNames()))
    return spark.createDataFrame(full, SCHEMA).select(*gold.FACT_COLUMNS)


def _content(df):
    return sorted((r.transaction_id, r.transaction_date and r.transaction_date.day, int(r.amount)) for r in df.collect())


def test_a_transaction_that_changes_day_leaves_its_old_day(spark):
    table = scratch_dir(spark, "fact-test")
    write_days(_fact(spark, [("a", 1, 5), ("b", 2, 6), ("c", None, 7)]), spark, table, "transaction_date", "transaction_id")
    before = {f.rsplit("/", 1)[0] for f in read_days(spark, table, SCHEMA, {"2025-03-02"}).inputFiles()}
    moved = _fact(spark, [("a", 3, 8), ("d", 3, 9)])
    for _ in range(2):  # a replay changes nothing
        out = models.persist_fact(spark, table, moved)
        assert _content(out) == _content(read_days(spark, table, SCHEMA)) == [("a", 3, 8), ("b", 2, 6), ("c", None, 7), ("d", 3, 9)]
    # The untouched day still stands in the folder of the first run.
    assert {f.rsplit("/", 1)[0] for f in read_days(spark, table, SCHEMA, {"2025-03-02"}).inputFiles()} == before


def test_a_merge_finds_the_days_it_must_open_by_their_keys(spark):
    table = scratch_dir(spark, "fact-test")
    write_days(_fact(spark, [(f"{d}-{n}", d, 1) for d in range(1, 9) for n in range(50)]), spark, table, "transaction_date", "transaction_id")
    ids = lambda *keys: spark.createDataFrame([(k,) for k in keys], "transaction_id string")
    assert days_holding(spark, table, ids("3-7", "5-49", "9-1")) == {"2025-03-03", "2025-03-05"}
    assert days_holding(spark, table, ids("x")) == set()
    models.persist_fact(spark, table, _fact(spark, [("3-7", 4, 2)]))
    assert changed_days(spark, table) == {"2025-03-03", "2025-03-04"}
    assert days_holding(spark, table, ids("3-7")) == {"2025-03-04"}
    assert _content(read_days(spark, table, SCHEMA, {"2025-03-03"}, back=1))[7] == ("3-15", 3, 1)


def test_a_rebuild_does_not_disturb_the_merged_fact(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = sorted(map(str, models.fact_transactions(spark, root).collect()))
    models.fact_transactions_full_rebuild(spark, root)
    assert sorted(map(str, models.fact_transactions(spark, root).collect())) == first


def test_time_inside_a_longer_version_is_no_gap(spark):
    day = lambda d: d and dt.datetime(2025, 3, d)
    rows = [(1, day(1), day(10)), (1, day(2), day(3)), (1, day(5), day(6)), (1, day(12), None), (2, day(1), None), (2, day(4), day(5)), (2, day(8), None)]
    history = spark.createDataFrame(rows, "k long, dbt_valid_from timestamp_ntz, dbt_valid_to timestamp_ntz")
    got = [(r.entity_id, r.gap_start.day, r.gap_end.day, r.gap_seconds) for r in reports.history_gaps(history, "k", "t").collect()]
    assert got == [(1, 10, 12, 2 * 86400.0)]
