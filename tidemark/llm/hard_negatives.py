"""Hard negatives by inner product, found with the threshold algorithm for top-k search over sorted lists.

For an anchor, its positives are the nearest vectors of its own label; negatives are the nearest vectors of other
labels whose score lies within a range of the positive's score (so that they are hard, but not likely unlabelled positives).

Vectors are dealt into blocks.  For every dimension a block keeps its vectors in order of that component.  An anchor
reads these lists from the end that its own component's sign makes the better one, all at the same depth, and each
vector met in any list gets its whole score at once (exact, in integers).  What is not met by then scores at most the sum of
the anchor's components times the last ones read: its threshold.  An anchor is done with a block when the threshold
is below the last place of each of its windows, strictly, so that ties are still found; a window with open places also
waits until the threshold is below its range.

Anchors are met with blocks in groups, and each pair of groups is one task's unit of work; what blocks return is the
best few of each window, which are then ranked over all blocks.

Defined cases: rows without id or label, or whose vector is missing or has a missing or non-finite component, take no
part; of rows with one id the least by label and vector does; shorter vectors end with zeros; components and scores are
clipped to 64 bits; other columns are ignored; an anchor without positives or without negatives in range gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize

#: Vectors in a block, and anchors that are met with it at once.
BLOCK = 8192
GROUP = 512
#: Entries read from each list in the first step; every further step reads to four times the depth.
FIRST_DEPTH = 32
#: Scores up to this are exact in double precision; others are computed with Python's integers.
_EXACT = 1 << 48
_LONG = (-(1 << 63), (1 << 63) - 1)


class Lists:
    """A block's vectors, and for each component their order by it."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.order = np.argsort(self.vectors.T, axis=1)
        self.values = np.take_along_axis(self.vectors.T, self.order, axis=1)

    def search(self, anchor: np.ndarray, usable: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``k`` best usable rows in each window (least and greatest score), best first."""
        size = len(self.ids)
        lists = np.flatnonzero(anchor)
        weights, falling = anchor[lists], anchor[lists] > 0
        whole = object if anchor.dtype == object else np.int64
        met, ranked = np.zeros(size, bool), np.zeros(0, whole)
        read, depth = 0, min(size, FIRST_DEPTH)
        while True:
            new = np.zeros(size, bool)
            new[self.order[lists[falling], size - depth:size - read]] = True
            new[self.order[lists[~falling], read:depth]] = True
            if depth == size:
                new[:] = True  # also what only lists without weight would bring
            new &= ~met
            met |= new
            rows = np.flatnonzero(new & usable)
            # Sorting these numbers sorts by score, and equal scores by falling id.
            ranked = np.sort(np.concatenate([ranked, (self.vectors[rows] @ anchor).astype(whole) * size + (size - 1 - rows)]))
            rest = not met.all()
            threshold = (weights * np.where(falling, self.values[lists, size - depth], self.values[lists, depth - 1])).sum() if rest else 0
            found = []
            for low, high in windows:
                begin, end = np.searchsorted(ranked, np.array([low * size, (high + 1) * size], whole))
                found.append(ranked[max(begin, end - k):end][::-1])
            if not rest or all(threshold < (f[-1] // size if len(f) == k else low) for f, (low, _) in zip(found, windows)):
                return [(self.ids[size - 1 - (f % size).astype(np.int64)], f // size) for f in found]
            read, depth = depth, min(size, 4 * depth)


def _vectors(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    for i, row in enumerate(column):
        out[i, :len(row)] = row.values.to_numpy()
    return out


def _meet(vectors: pa.Table, anchors: pa.Table, windows_of, same_label: bool, k: int) -> Iterator[tuple]:
    """``anchor_id``, number of the window, ``vec_id`` and score of the best of a block for each of its anchors' windows."""
    if not vectors.num_rows or not anchors.num_rows:
        return
    width = max(len(row) for column in (vectors["vector"], anchors["vector"]) for row in column)
    left, right = _vectors(vectors["vector"], width), _vectors(anchors["vector"], width)
    most = lambda x: max(int(x.max(initial=0)), -int(x.min(initial=0)))
    bound = most(left) * most(right) * width
    kind = np.float64 if bound < _EXACT else object
    lists = Lists(vectors["vec_id"].to_numpy(), vectors["label"].to_numpy(), left.astype(kind))
    for at, (anchor_id, label) in enumerate(zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist())):
        usable = (lists.labels == label) & (lists.ids != anchor_id) if same_label else lists.labels != label
        windows = [(max(low, -bound - 1), min(high, bound + 1)) for low, high in windows_of(at)]
        for number, (ids, scores) in enumerate(lists.search(right[at].astype(kind), usable, windows, k)):
            for vec_id, score in zip(ids.tolist(), scores.tolist()):
                yield anchor_id, number, vec_id, min(max(score, _LONG[0]), _LONG[1])


def _table(rows: Iterator[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * 4
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                    ["anchor_id", "window", "vec_id", "score"])


_FOUND = "anchor_id long, window int, vec_id long, score long"


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each window over all blocks, with their ``rank`` from 1 on."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, block: int = BLOCK, group: int = GROUP) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``label``, ``vector`` (whole numbers) and ``is_anchor``.  A negative's score is between
    ``least`` and ``most`` percent of the positive's.
    """
    spark = vectors.sparkSession
    usable = vectors.where("vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    one = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"), "is_anchor")).alias("row"))
    rows = materialize(one.select("vec_id", "row.*"), spark, "vectors")
    size = rows.agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    blocks, groups = max(1, -(-size["rows"] // block)), max(1, -(-size["anchors"] // group))
    deal = lambda seed, parts: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    candidates = rows.select("vec_id", "label", "vector", deal(0, blocks).alias("block"), every(groups).alias("group")).groupBy("block", "group")
    # Columns of their own, as both sides of a join come from the same rows.
    anchors = rows.where("is_anchor").select(*(F.col(c).alias(c) for c in ("vec_id", "label", "vector")))

    def nearest(left: pa.Table, right: pa.Table) -> pa.Table:
        return _table(_meet(left, right, lambda at: [(-(1 << 200), 1 << 200)], True, positives))

    def in_range(left: pa.Table, right: pa.Table) -> pa.Table:
        scores = right["scores"].to_pylist()
        windows = lambda at: [(-(-least * s // 100), most * s // 100) for s in scores[at]]
        return _table(_meet(left, right, windows, False, negatives))

    dealt = lambda df: df.select("*", every(blocks).alias("of_block"), deal(1, groups).alias("of_group")).groupBy("of_block", "of_group")
    near = materialize(_best(candidates.cogroup(dealt(anchors)).applyInArrow(nearest, _FOUND), positives).drop("window"), spark, "positives")
    ordered = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("rank", "score")))["score"].alias("scores"))
    found = _best(candidates.cogroup(dealt(anchors.join(ordered, "vec_id"))).applyInArrow(in_range, _FOUND), negatives)
    own = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(own, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def whole_components(embedding: str) -> Column:
    """An embedding in steps of 1/256, rounded down; missing if a component is not a finite number."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * 256)))


def mined_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh one counts under the next label, as a stand-in for wrong labels."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.select("vec_id", label.alias("label"), whole_components("embedding").alias("vector"), (F.col("vec_id") % 50 == 0).alias("is_anchor")))
