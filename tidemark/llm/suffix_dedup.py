"""Find long passages that several documents repeat, with a sparse suffix array.

Suffixes are retained only where the text itself selects them: at the ``GRAM``-word sequence with
the least key among ``REACH`` in a row.  Equal passages select equal places, so a passage of
``LENGTH`` words holds a retained suffix within its first ``REACH`` words.  Retained suffixes whose
next ``PREFIX`` words no other document repeats are dropped; the rest are sorted as a distributed
array, each is compared with its neighbours from other documents, and the match is extended to the
right and to the left.  Overlapping matches of one document join into one passage.

Defined cases: texts that are missing, empty or shorter than ``LENGTH`` words have no passage; a
missing ``doc_id`` counts as one document of its own; exact copies repeat each other throughout;
other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize
from tidemark.llm.suffix_array import SUFFIX, neighbour_matches, suffix_table
from tidemark.llm.words import BLOCK_DOCS, Words, grams, ids_of, in_blocks, member, mix, signed, unsigned, words_of

LENGTH = 50
GRAM = 8
REACH = 17
PREFIX = LENGTH - REACH - 1
#: Words kept before a retained suffix; a match that begins earlier holds an earlier suffix too.
BEFORE = REACH - 1


def retained(words: Words) -> np.ndarray:
    """Word positions of the least sequence among each ``REACH`` sequences in a row."""
    key, inside = grams(words, GRAM)
    if len(key) < REACH:
        return np.zeros(0, np.int64)
    key = np.where(inside, key, np.uint64(2**64 - 1))
    view = np.lib.stride_tricks.sliding_window_view(key, REACH)
    at = np.arange(len(view)) + view.argmin(axis=1)
    whole = words.doc[:len(view)] == words.doc[REACH + GRAM - 2:][:len(view)]
    return np.unique(at[whole])


def _prefixes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    at = retained(words)
    key, inside = grams(words, PREFIX)
    at = at[at < len(key)]
    at = at[inside[at]]
    return at, key[at]


def _prefix_rows(table: pa.Table) -> pa.Table:
    ids, words = ids_of(table["doc_id"]), words_of(table["text"])
    at, key = _prefixes(words)
    doc = ids[words.doc[at]]
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    # The least and the greatest document of each key are enough to see whether there are two.
    edge = np.ones(len(key) + 1, bool)
    edge[1:-1] = key[1:] != key[:-1]
    keep = edge[:-1] | edge[1:]
    return pa.table({"key": signed(key[keep]), "block": pa.array(np.full(int(keep.sum()), table["block"][0].as_py())),
                     "doc": pa.array(doc[keep])})


def _suffix_rows(table: pa.Table, shared: pa.Table) -> pa.Table:
    if not table.num_rows or not shared.num_rows:
        return suffix_table(np.zeros((0, 1), np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64))
    ids, words = ids_of(table["doc_id"]), words_of(table["text"])
    at, key = _prefixes(words)
    at = at[member(key, np.unique(unsigned(shared["key"])))[0]]
    # Each row reads: the suffix, then the words before it from right to left, so that equal suffixes lie by equal pasts.
    step = np.concatenate([np.arange(LENGTH), -np.arange(1, BEFORE + 1)])
    place = at[:, None] + step
    doc = words.doc[at][:, None]
    inside = (place >= words.first[doc]) & (place < words.first[doc + 1])
    code = (mix(words.key) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    codes = np.where(inside, code[np.clip(place, 0, len(code) - 1)], np.uint32(0))
    return suffix_table(codes, ids[words.doc[at]], at - words.first[words.doc[at]])


def repeated_passages(documents: DataFrame, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Passages of ``LENGTH`` words or more that another document holds too.

    Returns one row for each passage: ``doc_id``, ``start`` and ``end`` (word positions, end
    exclusive), ``n_words`` and ``other_doc_id``, the smallest document it was matched with.
    """
    docs = in_blocks(documents, block_docs)
    by_key = Window.partitionBy("key")
    shared = (
        docs.groupBy("block").applyInArrow(_prefix_rows, "key long, block long, doc long")
        .select("key", "block", F.min("doc").over(by_key).alias("low"), F.max("doc").over(by_key).alias("high"))
        .where("low < high").select("key", "block"))
    shared = materialize(shared, documents.sparkSession, "shared-suffixes")
    suffixes = docs.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_suffix_rows, SUFFIX)
    # Written once, as range partitioning reads its input twice.
    matches = neighbour_matches(materialize(suffixes, documents.sparkSession, "suffixes"), LENGTH)
    matches = matches.groupBy("doc_id", "start").agg(F.max("end").alias("end"), F.min("other_doc_id").alias("other_doc_id"))
    earlier = Window.partitionBy("doc_id").orderBy("start")
    joint = (
        matches.withColumn("new", F.coalesce(F.col("start") > F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True)))
        .withColumn("passage", F.sum(F.col("new").cast("int")).over(earlier)))
    out = joint.groupBy("doc_id", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("other_doc_id").alias("other_doc_id"))
    known = lambda c: F.when(F.col(c) < F.lit(2**63 - 1), F.col(c)).alias(c)
    return out.select(known("doc_id"), "start", "end", (F.col("end") - F.col("start")).alias("n_words"), known("other_doc_id"))


def suffix_array_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
