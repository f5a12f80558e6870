"""Remove passages that an earlier document already holds, by difference-cover anchors.

Words are hashed in short windows only at positions whose remainder modulo ``PERIOD`` lies in a
difference cover.  For any two positions some common shift brings both into the cover, so two equal
passages of ``LENGTH`` words always share an anchor at the same distance from their starts.  Anchors
found in one document only are dropped; windows of ``LENGTH`` words are then extended around the
others and compared exactly (by 128-bit keys).

Documents are handled in blocks.  A block sends each distinct key once, so a passage that a third
of all documents hold puts no more than a row for each block in one task.

Defined cases: a missing or empty text has no words; a missing ``doc_id`` counts as the largest;
rows that repeat a ``doc_id`` do not remove each other's words; all other columns are ignored.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize
from tidemark.llm.words import (BLOCK_DOCS, Words, covered, grams, ids_back, ids_of, in_blocks, joined, member, signed,
                                unsigned, words_of)

LENGTH = 13
PERIOD = 7
#: Every remainder modulo 7 is a difference of two of these.
COVER = (0, 1, 3)
#: The longest anchor that fits into a window behind any shift below the period.
ANCHOR = LENGTH - PERIOD + 1


def _block(table: pa.Table) -> tuple[np.ndarray, Words]:
    table = table.take(pc.sort_indices(table["doc_id"]))
    return ids_of(table["doc_id"]), words_of(table["text"])


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start and key of each anchor."""
    key, inside = grams(words, ANCHOR)
    place = np.arange(len(key)) - words.first[words.doc[:len(key)]]
    at = np.flatnonzero(inside & np.isin(place % PERIOD, COVER))
    return at, key[at]


def _ends(ids: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows in order of ``ids``: one row of each distinct key, with its least and greatest id."""
    order = np.argsort(keys[0], kind="stable")
    key = keys[0][order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    at = np.flatnonzero(new)
    upto = np.append(at[1:], len(key)) - 1
    return order[at], ids[order[at]], ids[order[upto]] if len(key) else ids[:0]


def _anchor_rows(table: pa.Table) -> pa.Table:
    ids, words = _block(table)
    at, key = _anchors(words)
    one, low, high = _ends(ids[words.doc[at]], key)
    more = high > low
    key = np.concatenate([key[one], key[one][more]])
    return pa.table({"key": signed(key), "block": pa.array(np.full(len(key), table["block"][0].as_py())),
                     "doc": pa.array(np.concatenate([low, high[more]]))})


def _candidates(words: Words, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and keys of each window around an anchor that several documents hold."""
    at, key = _anchors(words)
    hit = np.zeros(len(words.key) + PERIOD + 1, np.int64)
    hit[at[member(key, np.sort(shared))[0]] + 1] = 1
    hit = np.cumsum(hit)
    one, inside = grams(words, LENGTH)
    start = np.flatnonzero(inside & (hit[PERIOD:][:len(one)] > hit[:len(one)]))
    return start, one[start], grams(words, LENGTH, seed=1)[0][start]


def _window_rows(table: pa.Table, shared: pa.Table) -> pa.Table:
    empty = not table.num_rows or not shared.num_rows
    ids, words = _block(table.slice(0, 0) if empty else table)
    start, one, two = _candidates(words, unsigned(shared["key"]))
    row, low, high = _ends(ids[words.doc[start]], one)
    return pa.table({"key": signed(one[row]), "key2": signed(two[row]), "low": pa.array(low), "high": pa.array(high),
                     "block": pa.array(np.full(len(row), 0 if empty else table["block"][0].as_py()))})


def _result_rows(table: pa.Table, seen: pa.Table) -> pa.Table:
    ids, words = _block(table)
    order = np.argsort(key := unsigned(seen["key"]))
    key, earliest = key[order], seen["first"].combine_chunks().to_numpy(zero_copy_only=False)[order]
    removed = np.zeros(len(words.key), bool)
    if len(key):
        window, inside = grams(words, LENGTH)
        held, at = member(window, key)
        start = np.flatnonzero(inside & held & (earliest[at] < ids[words.doc[:len(window)]]))
        removed = covered(start, LENGTH, len(removed))
    total = np.concatenate([[0], np.cumsum(removed)])
    return pa.table({"doc_id": ids_back(ids), "n_words": pa.array(np.diff(words.first)),
                     "n_removed": pa.array(np.diff(total[words.first])),
                     "kept_text": pa.array([x.decode() for x in joined(words, ~removed)], pa.string())})


def remove_repeated_passages(documents: DataFrame, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Each document without the words of windows that start in an earlier document too.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, one row for each document.
    """
    docs = in_blocks(documents, block_docs)
    by_key = Window.partitionBy("key")
    shared = (
        docs.groupBy("block").applyInArrow(_anchor_rows, "key long, block long, doc long")
        .select("key", "block", F.min("doc").over(by_key).alias("first"), F.max("doc").over(by_key).alias("last"))
        .where("first < last").select("key", "block"))
    shared = materialize(shared, documents.sparkSession, "shared-anchors")
    seen = (
        docs.groupBy("block").cogroup(shared.groupBy("block"))
        .applyInArrow(_window_rows, "key long, key2 long, low long, high long, block long")
        .select("key", "block", "high", F.min("low").over(Window.partitionBy("key", "key2")).alias("first"))
        .where("first < high").select("key", "block", "first"))
    seen = materialize(seen, documents.sparkSession, "repeated-windows")
    return docs.groupBy("block").cogroup(seen.groupBy("block")).applyInArrow(
        _result_rows, "doc_id long, n_words long, n_removed long, kept_text string")


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many words earlier documents already hold, and a digest of the rest."""
    out = remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
