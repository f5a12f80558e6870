"""Find benchmark items inside documents, also with small edits.

The CGK random walk turns edit distance into Hamming distance: at each step it writes down the word it
stands on and moves on or stays, as a random function of step and word tells.  Equal words after an
edit fall back into step.  A signature is a random sample of the written words; ``ROUNDS`` independent
walks give each stretch several chances to agree.  Items are embedded from every word on, documents
from every ``stride``-th, so an item's copy meets its signature at several places.

A bitmap of fixed size tells which document signatures may belong to an item.  The stretches around
those go through a join with the items' signatures, and each pair is then decided by the exact edit
distance, in words, between the item and its best place in the stretch.

Defined cases: words are compared in lower case; items with fewer than ``LEAST`` words are too short to
tell a leak and are passed over, like missing texts; a missing ``doc_id`` stays missing; an item that a
document holds several times is reported once; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize
from tidemark.llm.words import mix, words_of

ROUNDS = 5
LEAST = 5
#: Largest edit distance as a share of the item's words.
EDITS = 0.2
#: Bits of the map of item signatures.
BITS = 1 << 24
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


class Walk(NamedTuple):
    """``steps`` of the walk, of which ``sample`` are compared; documents are embedded from every ``stride``-th word."""

    steps: int
    sample: int
    stride: int
    least: int


#: Long items have room for longer, more telling walks.
WALKS = (Walk(12, 7, 2, 20), Walk(8, 5, 1, LEAST))


def embed(key: np.ndarray, start: np.ndarray, walk: Walk, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """Signature of the walk from each start, and the word it ends on."""
    rng = np.random.default_rng([walk.steps, turn])
    chosen = set(rng.choice(walk.steps, walk.sample, replace=False).tolist())
    coin = mix(key + np.uint64(rng.integers(1 << 62)))
    # Walks may run over the end of the last text; nothing there counts.
    coin = np.concatenate([coin, np.zeros(walk.steps, np.uint64)])
    at = start.copy()
    out = np.full(len(start), walk.steps * 64 + turn, np.uint64)
    for step in range(walk.steps):
        here = coin[at]
        if step in chosen:
            out += here
            out *= np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        at += here.view(np.int64) >> step & 1
    return out, at


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = words_of(batch["text"])
        size = np.diff(words.first)
        for walk, most in zip(WALKS, (np.inf, WALKS[0].least)):
            mine = (size >= walk.least) & (size < most)
            start = np.flatnonzero(mine[words.doc]) if len(words.doc) else np.zeros(0, np.int64)
            for turn in range(ROUNDS if len(start) else 0):
                signature, end = embed(words.key, start, walk, turn)
                # A walk that leaves its item says nothing about it; the first start always counts.
                whole = (end < words.first[words.doc[start] + 1]) | (start == words.first[words.doc[start]])
                yield pa.record_batch({"signature": pa.array(signature[whole].view(np.int64)), "item": batch["item"].take(pa.array(words.doc[start[whole]])),
                                       "short": pa.array(np.full(int(whole.sum()), walk is WALKS[1]))})


def _bit_places(signature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return signature & (BITS - 1), signature >> 32 & (BITS - 1)


def _bitmap(signatures: DataFrame) -> np.ndarray:
    """Two bits for every item signature; at most ``BITS`` bits come to the driver, however many items there are."""
    places = F.explode(F.array(F.col("signature").bitwiseAND(BITS - 1), F.shiftright("signature", 32).bitwiseAND(BITS - 1)))
    rows = (signatures.select(places.alias("bit")).groupBy(F.shiftright("bit", 6).alias("cell"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toPandas())
    out = np.zeros(BITS // 64, np.int64)
    out[rows["cell"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return out


def _suspects(documents: DataFrame, bitmap: np.ndarray, walks: list[Walk], reach: int) -> DataFrame:
    """Stretches of documents around two or more possible item signatures, with those signatures."""
    shared = documents.sparkSession.sparkContext.broadcast(bitmap)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                words = words_of(part["text"])
                place = np.arange(len(words.key)) - words.first[words.doc]
                found = []
                for walk in walks:
                    start = np.flatnonzero(place % walk.stride == 0)
                    for turn in range(ROUNDS if len(start) else 0):
                        signature, _ = embed(words.key, start, walk, turn)
                        one, two = _bit_places(signature.view(np.int64))
                        hit = np.flatnonzero(bits[one >> 6] >> (one & 63) & 1)
                        hit = hit[bits[two[hit] >> 6] >> (two[hit] & 63) & 1 > 0]
                        found.append((start[hit], signature[hit]))
                if not found:
                    continue
                at, signature = map(np.concatenate, zip(*found))
                order = np.argsort(at, kind="stable")
                at, signature = at[order], signature[order]
                new = np.ones(len(at), bool)
                new[1:] = (words.doc[at[1:]] != words.doc[at[:-1]]) | (np.diff(at) > reach)
                begin = np.flatnonzero(new)
                end = np.append(begin[1:], len(at))[:len(begin)]
                # The different signatures of each stretch.
                stretch = np.cumsum(new) - 1
                signature = signature[np.lexsort((signature, stretch))]
                fresh = new.copy()
                fresh[1:] |= signature[1:] != signature[:-1]
                several = np.bincount(stretch[fresh], minlength=len(begin)) > 1
                bounds = np.searchsorted(stretch[fresh], np.arange(len(begin) + 1)).astype(np.int32)
                signatures = pa.ListArray.from_arrays(pa.array(bounds), pa.array(signature[fresh].view(np.int64))).filter(pa.array(several))
                begin, end = begin[several], end[several]
                doc = words.doc[at[begin]]
                first = np.maximum(at[begin] - reach, words.first[doc])
                last = np.minimum(at[end - 1] + 2 * reach, words.first[doc + 1]) - 1
                data = words.data.tobytes()
                yield pa.record_batch({
                    "doc_id": part["doc_id"].take(pa.array(doc)),
                    "stretch": pa.array([data[a:b].decode() for a, b in zip(words.start[first].tolist(), words.end[last].tolist())], pa.string()),
                    "signatures": signatures})

    return documents.mapInArrow(look, "doc_id long, stretch string, signatures array<long>")


def best_distance(item: list[str], text: list[str]) -> int:
    """Least number of word edits between the item and any stretch of the text (bit-parallel)."""
    size = len(item)
    places: dict[str, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << size - 1
    plus, minus, now = full, 0, size
    best = size
    for word in text:
        equal = places.get(word, 0)
        across = (((equal & plus) + plus) ^ plus) | equal | minus
        up = minus | ~(across | plus) & full
        down = plus & across
        now += bool(up & top) - bool(down & top)
        best = min(best, now)
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~((equal | minus) | up) & full
        minus = up & (equal | minus)
    return best


def _verify(pairs: DataFrame, edits: float) -> DataFrame:
    """Those ``pairs`` whose stretch holds the item with at most the share ``edits`` of its words edited."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, distances = [], [], []
            for row, (item, text) in enumerate(zip(batch["item"].to_pylist(), batch["stretch"].to_pylist())):
                words, text = _WORD.findall(item), _WORD.findall(text)
                most = int(edits * len(words))
                # Each word that the stretch lacks takes an edit of its own, which rules out most pairs.
                present = set(text)
                if sum(word not in present for word in words) <= most and (distance := best_distance(words, text)) <= most:
                    kept.append(row)
                    sizes.append(len(words))
                    distances.append(distance)
            found = batch.select(["doc_id", "item_id"]).take(pa.array(kept, pa.int64()))
            yield pa.record_batch([*found.columns, pa.array(sizes, pa.int64()), pa.array(distances, pa.int64())],
                                  ["doc_id", "item_id", "n_item_words", "distance"])

    item_id = pairs.schema["item_id"].dataType.simpleString()
    return pairs.mapInArrow(check, f"doc_id long, item_id {item_id}, n_item_words long, distance long")


def find_leaks(documents: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_item_words`` and ``distance`` of every benchmark item a document holds."""
    spark = documents.sparkSession
    items = benchmark.select("item_id", F.lower("text").alias("item")).where("item is not null").distinct()
    signatures = materialize(items.select("item", F.col("item").alias("text")).distinct().mapInArrow(_item_rows, "signature long, item string, short boolean"),
                             spark, "item-signatures")
    used = {r[0] for r in signatures.select("short").distinct().collect()}
    longest = items.agg(F.max(F.size(F.split("item", r"[\x20\x09-\x0D]+")))).first()[0] or 1
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    suspects = _suspects(rows, _bitmap(signatures), [w for w, short in zip(WALKS, (False, True)) if short in used], int(longest))
    suspects = materialize(suspects.withColumn("id", F.monotonically_increasing_id()), spark, "suspects")
    pairs = suspects.select("id", F.explode("signatures").alias("signature")).join(signatures, "signature")
    # One signature in common is often chance; a leak, also an edited one, has several.
    pairs = pairs.groupBy("id", "item").agg(F.count_distinct("signature").alias("n")).where("n > 1").select("id", "item")
    checked = _verify(pairs.join(suspects, "id").join(items, "item").select("doc_id", "item_id", "item", "stretch"), edits)
    return checked.groupBy("doc_id", "item_id", "n_item_words").agg(F.min("distance").alias("distance"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the number of edited words."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
