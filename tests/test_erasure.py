"""Erasure of personal data, and tables that are published together.  All rows are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import erasure
from tidemark.jobs.feed import current_customers_applying_deletes
from tidemark.plans.erasure import PERSONAL, erase_landed
from tidemark.schemas import CUSTOMER_HISTORY, LANDING_RECORDS, _schema
from tidemark.session import configure
from tidemark.sources.table_sets import publish_together, read_published


def _loads(text):
    def once(pairs):
        if len({k for k, _ in pairs}) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)
    return json.loads(text, object_pairs_hook=once)


def _customer(payload, key):
    for part in ((payload or {}).get("after"), (payload or {}).get("before"), key):
        if (part or {}).get("customer_id") is not None:
            return int(part["customer_id"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_nothing_personal_is_left_of_deleted_customers(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = erasure.customer_erasure(spark, root).collect()
    there = {r.customer_id for r in current_customers_applying_deletes(spark, root).collect()}
    before, known, expected = spark.read.parquet(f"{root}/landing_records.parquet").where("kafka_topic like '%.customers'").collect(), set(), []
    parsed = []
    for r in before:
        try:
            payload = _loads(r.payload) if r.payload is not None else None
        except ValueError:
            payload = None
        try:
            key = json.loads(r.kafka_key) if r.kafka_key else None
        except ValueError:
            key = None
        parsed.append((r, payload, _customer(payload, key)))
        known |= {parsed[-1][2]} if isinstance(payload, dict) else set()
    for r, payload, customer in parsed:
        gone = customer in known - there - {None}
        if payload is None:
            after = None if gone or customer is None else r.payload
        elif gone:
            for image in (payload.get("before"), payload.get("after")):
                (image or {}).update({c: None for c in PERSONAL if c in (image or {})})
            after = payload
        else:
            after = r.payload
        expected.append(((r.source_file, r.kafka_partition, r.kafka_offset, r.kafka_key), after))
    edited = {place for place, after in expected if isinstance(after, dict)}
    text = lambda x: json.dumps(x, sort_keys=True) if isinstance(x, dict) else x
    result = [((r.source_file, r.kafka_partition, r.kafka_offset, r.kafka_key), r.payload) for r in got]
    result = [(place, text(json.loads(x)) if x and place in edited else x) for place, x in result]
    assert sorted(map(str, result)) == sorted(str((place, text(after))) for place, after in expected)
    history = read_published(spark, erasure.CUSTOMER_TABLES, "customer_history", CUSTOMER_HISTORY)
    assert history.count() == spark.read.parquet(f"{root}/customer_history.parquet").count()
    gone = history.where(~F.col("customer_id").isin(*there) & F.col("customer_id").isin(*(k for k in known if k is not None)))
    assert scale == "odd" or (edited and gone.count())
    assert gone.where(" or ".join(f"{c} is not null" for c in PERSONAL)).isEmpty()


def test_payloads_that_cannot_be_parsed_go_when_they_may_name_an_erased_customer(spark):
    payloads = ['{"after": {"customer_id": 1, "email": "a", "email": "b"}}', '{"after": ', None, '{"after":  {"customer_id": 1, "email": "a", "note": 1.50}}', '[1]']
    keys = ['{"customer_id": 1}', '{"customer_id": 2}', None]
    row = lambda n, payload, key: ("f", 2025, 3, 1, 0, "", "x.customers", 0, n, key, None, payload)
    rows = [row(n, p, k) for n, (p, k) in enumerate((p, k) for p in payloads for k in keys)]
    out = erase_landed(spark.createDataFrame(rows, LANDING_RECORDS), spark.createDataFrame([(1,)], "customer_id long")).orderBy("kafka_offset").collect()
    got = [r.payload for r in out]
    assert got[:9] == [None, payloads[0], None, None, payloads[1], None, None, None, None]
    assert [json.loads(x) for x in got[9:12]] == [{"after": {"customer_id": 1, "email": None, "note": 1.5}}] * 3
    assert got[12:] == ["[1]"] * 3


def test_a_failure_between_two_tables_leaves_all_as_they_were(spark, data_dir):
    configure(spark, f"{data_dir}/made-up")
    schema = _schema("n int")
    frame = lambda n: spark.createDataFrame([(n,)], schema)
    state = lambda: [read_published(spark, "pair", t, schema).first().n for t in ("a", "b")]
    publish_together(spark, "pair", {"a": frame(1), "b": frame(1)})
    with pytest.raises(Exception):
        publish_together(spark, "pair", {"a": frame(2), "b": frame(2).select(F.raise_error(F.lit("lost")).cast("int").alias("n"))})
    assert state() == [1, 1]
    publish_together(spark, "pair", {"b": frame(3)})
    assert state() == [1, 3]
