"""Hard-negative mining against scoring every pair of rows."""

import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm.hard_negatives import hard_negatives, whole_components


def _rows(rng, n=160, width=6, size=3):
    # Small components make many equal scores.
    rows = [(i, rng.randint(0, 3), [rng.randint(-size, size) for _ in range(width)]) for i in range(n)]
    rows += [(n + i, 2, rows[5][2]) for i in range(20)] + [(n + 30, 1, [0] * width), (n + 31, 1, [3]), (n + 32, 7, [1] * width), (n + 33, 1, [])]
    return rows


def _plain(rows, anchors, least=50, most=95):
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for i, label, vector in rows:
        if i not in anchors:
            continue
        order = sorted((-score(vector, v), j, other) for j, other, v in rows if j != i)
        for s, p, _ in [r for r in order if r[2] == label][:5]:
            hard = [r for r in order if r[2] != label and least * -s <= 100 * -r[0] <= most * -s][:3]
            out |= {(i, p, k, n, -s, -t) for k, (t, n, _) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("size, block, group", [(3, 50, 7), (3, 8192, 512), (2**40, 60, 9)])
def test_the_hardest_negatives_are_found(spark, size, block, group):
    rows = _rows(random.Random(size), size=size)
    if size > 3:
        rows = [(i, label, [x // 2**12 for x in v]) for i, label, v in rows]  # scores beyond double precision, within 64 bits
    anchors = {i for i, *_ in rows if i % 4 == 0} | {190, 191, 192, 193}
    odd = [(None, 1, [1] * 6), (900, None, [1] * 6), (901, 1, None), (902, 1, [1, None]), rows[3]]
    frame = spark.createDataFrame([(i, label, v, i in anchors, 0) for i, label, v in rows + odd], "vec_id long, label int, vector array<long>, is_anchor boolean, block int")
    got = [tuple(r) for r in hard_negatives(frame.repartition(4), block=block, group=group).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(rows, anchors)


def test_components_are_rounded_down_and_must_be_finite(spark):
    rows = [([0.5, -0.001, 1.0],), ([float("nan")],), ([float("-inf"), 1.0],), ([None, 1.0],), (None,), ([],)]
    frame = spark.createDataFrame(rows, "e array<float>")
    assert [r[0] for r in frame.select(whole_components("e")).collect()] == [[128, -1, 256], None, None, None, None, []]


def test_a_table_without_vectors_gives_no_rows(spark):
    frame = spark.createDataFrame([], "vec_id long, label int, vector array<long>").withColumn("is_anchor", F.lit(True))
    assert hard_negatives(frame).count() == 0
