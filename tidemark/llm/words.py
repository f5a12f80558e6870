"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of characters other than space and the ASCII controls 0x09 to 0x0D.  Those
separators are single bytes, so words are found in the bytes without decoding.  Equal words have
equal 64-bit keys; the chance that two different words share one is about 2**-62.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents that one task handles together.  Keys repeated inside a block are exchanged once.
BLOCK_DOCS = 500

#: Stands for a missing doc_id inside tasks: such a document comes after every other.
NO_ID = np.iinfo(np.int64).max

_PIECE = 1 << 21
_STEP = np.uint64(0x9E3779B97F4A7C15)
_GRAM = np.uint64(0xD6E8FEB86659FD93)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class Words(NamedTuple):
    """``first[d]`` to ``first[d + 1]`` are the words of text ``d``; ``bounds`` are its bytes."""

    data: np.ndarray
    bounds: np.ndarray
    first: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out)

    return series(int(_STEP)), series(pow(int(_STEP), -1, 1 << 64))


def utf8(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row and the offsets of each; a missing text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, at, data = texts.buffers()
    bounds = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return (_LOWER[data] if lower else data), bounds - bounds[0]


def span_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A key for the bytes of each span; spans are in order and do not overlap."""
    out, i = np.empty(len(start), np.uint64), 0
    while i < len(start):
        low = start[i]
        j = max(i + 1, int(np.searchsorted(end, low + _PIECE, "right")))
        size = int(end[j - 1] - low)
        up, down = _powers(1 << max(21, size.bit_length()))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE[data[low:low + size]] * up[:size], out=total[1:])
        s = start[i:j] - low
        out[i:j] = mix((total[end[i:j] - low] - total[s]) * down[s])
        i = j
    return out


def words_of(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    data, bounds = utf8(texts, lower)
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~IS_SPACE[data]
    # A text begins a new word even where no separator stands before it.
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    start = np.flatnonzero(solid[1:-1] & (~solid[:-2] | cut[:-1]))
    end = np.flatnonzero(solid[1:-1] & (~solid[2:] | cut[1:])) + 1
    first = np.searchsorted(start, bounds)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    return Words(data, bounds, first, doc, start, end, span_keys(data, start, end))


def grams(words: Words, n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Key of the ``n`` words from each word on, and whether they all lie in one text."""
    size = len(words.key) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    factor = _GRAM + np.uint64(2 * seed)
    key = words.key[:size].copy()
    for j in range(1, n):
        key = key * factor + words.key[j:j + size]
    return mix(key), words.doc[:size] == words.doc[n - 1:]


def covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a window of ``n`` words beginning at one of ``starts``."""
    edge = np.zeros(size + 1, np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + n, -1)
    return np.cumsum(edge[:-1]) > 0


def joined(words: Words, keep: np.ndarray) -> list[bytes]:
    """The kept words of each text, joined by one space."""
    edge = np.zeros(len(words.data) + 2, np.int8)
    kept = np.flatnonzero(keep)
    doc = words.doc[kept]
    last = np.ones(len(kept), bool)
    last[:-1] = doc[1:] != doc[:-1]
    edge[words.start[kept]] += 1
    # The separator after a word goes along, unless the word is the last one kept.
    np.add.at(edge, words.end[kept] + ~last, -1)
    use = np.cumsum(edge[:-2], dtype=np.int8) > 0
    out = np.where(IS_SPACE[words.data], np.uint8(32), words.data)[use].tobytes()
    at = np.concatenate([[0], np.cumsum(use)])[words.bounds].tolist()
    return [out[a:b] for a, b in zip(at, at[1:])]


def ids_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.int64()), int(NO_ID)).to_numpy(zero_copy_only=False)


def ids_back(ids: np.ndarray) -> pa.Array:
    return pa.array(ids, pa.int64(), mask=ids == NO_ID)


def signed(keys: np.ndarray) -> pa.Array:
    """Keys as Spark's signed 64-bit integers."""
    return pa.array(keys.view(np.int64))


def unsigned(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def member(keys: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether the sorted array ``of`` holds it, and where."""
    if not len(of):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(of, keys), len(of) - 1)
    return of[at] == keys, at


def in_blocks(documents: DataFrame, block_docs: int = BLOCK_DOCS, *more: str) -> DataFrame:
    """``doc_id``, ``text``, the columns ``more`` and the ``block`` of each document; the number of blocks follows the input."""
    blocks = max(1, -(-documents.count() // block_docs))
    spread: Column = F.xxhash64("doc_id", F.length("text"))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *more,
        F.pmod(spread, F.lit(blocks)).alias("block"))
