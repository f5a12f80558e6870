"""A suffix array as a range-partitioned table, and the matches between its neighbours.

Each row is a suffix: ``suffix`` holds big-endian 32-bit word codes (0 for no word), first the
``length`` words from its place on, then the words before it from right to left.  Sorting puts equal
passages side by side, and among them those with equal pasts.

The nearest row of another document is the one that agrees longest to the right, yet a match may need
words to the left that only a row further off shares.  Rows for which that can be so also give keys of
the ``length``-word windows around their place, and equal keys of different documents are matches too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize
from tidemark.llm.words import mix

SUFFIX = "suffix binary, doc long, place long"
MATCH = "doc_id long, start long, end long, other_doc_id long"
FOUND = f"{MATCH}, window long, {SUFFIX}"


def suffix_table(codes: np.ndarray, doc: np.ndarray, place: np.ndarray) -> pa.Table:
    """Suffix rows from a matrix of word codes."""
    rows, size = codes.astype(">u4").tobytes(), 4 * codes.shape[1]
    return pa.table({"suffix": pa.array([rows[i:i + size] for i in range(0, len(rows), size)], pa.binary()),
                     "doc": pa.array(doc), "place": pa.array(place)})


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Leading codes that two rows share; 0 stands for no word."""
    return np.logical_and.accumulate((a == b) & (a != 0), axis=1).sum(axis=1)


def _compare(codes: np.ndarray, doc: np.ndarray, place: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Matches of each row of a sorted array with the nearest rows of other documents on both sides."""
    n, found = len(doc), []
    new = np.ones(n, bool)
    new[1:] = doc[1:] != doc[:-1]
    run = np.flatnonzero(new)
    which = np.cumsum(new) - 1
    before = run[which] - 1
    after = np.append(run[1:], n)[which]
    for other in (before, after):
        row = np.flatnonzero((other >= 0) & (other < n))
        a, b = codes[row], codes[other[row]]
        right, left = _common(a[:, :length], b[:, :length]), _common(a[:, length:], b[:, length:])
        long = right + left >= length
        row, right, left = row[long], right[long], left[long]
        found.append((doc[row], place[row] - left, place[row] + right, doc[other[row]]))
    return dict(zip(("doc_id", "start", "end", "other_doc_id"), map(np.concatenate, zip(*found))))


def _found(**columns: np.ndarray | list) -> pa.RecordBatch:
    """Rows of ``FOUND``, null where no column is given."""
    size = len(next(iter(columns.values())))
    kinds = {c.split()[0]: pa.binary() if c.endswith("binary") else pa.int64() for c in FOUND.split(", ")}
    return pa.record_batch({c: pa.array(columns[c], kind) if c in columns else pa.nulls(size, kind) for c, kind in kinds.items()})


def _windows(codes: np.ndarray, doc: np.ndarray, place: np.ndarray, length: int, first: bool, last: bool) -> pa.RecordBatch:
    """Keys of the windows that a row may share with rows beyond the ones beside it.

    All rows that share the part of a window from its place on lie together.  So a window matters only
    if a row beside it shares that part and either differs to the left or is of the same document.  The
    outer rows only serve as neighbours, unless they are the ``first`` or ``last`` of the range: what
    lies beyond is unknown then, and all their windows count.  ``other_doc_id`` is a document beside the
    row that shares the window.
    """
    n, before = len(doc), codes.shape[1] - length
    right, left = _common(codes[:-1, :length], codes[1:, :length]), _common(codes[:-1, length:], codes[1:, length:])
    same = doc[:-1] == doc[1:]
    wanted = np.zeros(n, bool)
    wanted[0 if first else 1:n if last else n - 1] = True
    text = np.concatenate([codes[:, length:][:, ::-1], codes[:, :length]], axis=1)
    factor = mix(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
    parts = []
    for back in range(before + 1):
        near = right >= length - back
        shared = near & (left >= back)
        unsure = near & (same | (left < back))
        row = np.zeros(n, bool)
        row[:-1] |= unsure
        row[1:] |= unsure
        row[0] |= first
        row[-1] |= last
        row = np.flatnonzero(row & wanted)
        window = text[row, before - back:before - back + length]
        whole = (window != 0).all(axis=1)
        row, window = row[whole], window[whole]
        other = doc.copy()
        other[1:] = np.where(shared & ~same, doc[:-1], other[1:])
        other[:-1] = np.where(shared & ~same, doc[1:], other[:-1])
        key = (mix(window.astype(np.uint64)) * factor).sum(axis=1, dtype=np.uint64)
        parts.append((doc[row], place[row] - back, place[row] - back + length, other[row], mix(key).view(np.int64)))
    return _found(**dict(zip(("doc_id", "start", "end", "other_doc_id", "window"), map(np.concatenate, zip(*parts)))))


def _neighbours(batches: Iterable[pa.RecordBatch], length: int, windows: bool) -> Iterator[pa.RecordBatch]:
    """Compare the rows of one sorted range; its first and last rows come out again with their suffix."""
    tail, beside, first = None, None, True

    def edge(rows: pa.Table) -> pa.RecordBatch:
        return _found(**{c: rows[c].to_pylist() for c in ("suffix", "doc", "place")})

    def arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes = np.frombuffer(b"".join(rows["suffix"].to_pylist()), ">u4").reshape(rows.num_rows, -1)
        return codes, rows["doc"].combine_chunks().to_numpy(), rows["place"].combine_chunks().to_numpy()

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = new = pa.Table.from_batches([batch])
        lone = beside is None or beside.num_rows < 2
        if tail is not None:
            rows, new = pa.concat_tables([tail, rows]), pa.concat_tables([beside, rows])
        codes, doc, place = arrays(rows)
        yield _found(**_compare(codes, doc, place, length))
        if windows:
            yield _windows(*arrays(new), length, lone, False)
        beside = new.slice(max(0, new.num_rows - 2))
        change = np.flatnonzero(doc[1:] != doc[:-1])
        if first:
            yield edge(rows.slice(0, 1))
            if len(change):
                yield edge(rows.slice(int(change[0]) + 1, 1))
            first = False
        # The last row, and the last one of another document, meet the rows that follow.
        keep = ([int(change[-1])] if len(change) else []) + [rows.num_rows - 1]
        tail = rows.take(pa.array(keep))
    if tail is not None:
        yield edge(tail)
        if windows:
            yield _windows(*arrays(beside), length, beside.num_rows < 2, True)


def neighbour_matches(suffixes: DataFrame, length: int) -> DataFrame:
    """Matches of ``length`` words or more between neighbours of different documents.

    The rows are dealt by range over the whole suffix, so equal passages of many documents spread
    over many tasks; the ends of each task's range are compared once more among themselves.
    """
    order = ("suffix", "doc", "place")
    compare = lambda windows: lambda batches: _neighbours(batches, length, windows)
    found = materialize(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare(True), FOUND),
                        suffixes.sparkSession, "neighbours")
    ends = found.where("suffix is not null").select(*order).coalesce(1).sortWithinPartitions(*order)
    columns = ("doc_id", "start", "end", "other_doc_id")
    near = found.unionByName(ends.mapInArrow(compare(False), FOUND)).where("suffix is null and window is null").select(*columns)
    windows = found.where("window is not null").select("window", *columns)
    holders = windows.groupBy("window").agg(F.min(F.least("doc_id", "other_doc_id")).alias("low"), F.max(F.greatest("doc_id", "other_doc_id")).alias("high"))
    # Written first, so that a join with a window of very many rows can be split.
    holders = materialize(holders.where("low < high"), suffixes.sparkSession, "shared-windows")
    far = windows.join(holders, "window").withColumn("other_doc_id", F.when(F.col("low") < F.col("doc_id"), F.col("low")).otherwise(F.col("high")))
    return near.unionByName(far.select(*columns))
