"""Language of each text, from Bloom filters that hold a bit for every language.

An n-gram is four bytes of lower-cased text in which everything but letters counts as a space.  For
each language the n-grams that make up at least ``TYPICAL`` of its training text enter one filter
whose slots are masks of languages; there are at most ``1 / TYPICAL`` of them, so the filter's size
is bounded whatever the corpus.  Looking up an n-gram yields all languages that hold it at once.
A text's hits for each language are corrected for the filter's false positives, and the language
with most of them wins.

Defined cases: a text that is missing or has no letter is ``und`` with score 0, as is every text when
there was nothing to learn from; a text without any known n-gram gets the most common language with
score 0; ties go to the alphabetically first; training rows without language, text or ``doc_id`` are
not learned from; extra columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidemark.llm.words import mix, utf8

TYPICAL = 2e-5
SLOTS = 1 << 20
UNKNOWN = "und"

_LETTER = np.full(256, 32, np.uint8)
_LETTER[128:] = np.arange(128, 256)
for _low, _high in ((65, 90), (97, 122)):
    _LETTER[_low:_high + 1] = np.arange(_low, _high + 1) | 32


class Filter(NamedTuple):
    """``masks[slot]`` holds a bit for each language; ``wrong`` is each language's false positive rate."""

    languages: list[str]
    masks: np.ndarray
    wrong: np.ndarray
    common: int


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts and the text each lies in; runs of spaces are left out."""
    data, bounds = utf8(texts)
    if len(data) < 4:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    data = _LETTER[data]
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32) | (doc[1:] != doc[:-1])
    data, doc = data[keep].astype(np.uint32), doc[keep]
    size = max(0, len(data) - 3)
    gram = data[:size] | data[1:size + 1] << np.uint32(8) | data[2:size + 2] << np.uint32(16) | data[3:size + 3] << np.uint32(24)
    inside = doc[:size] == doc[3:]
    return gram[inside], doc[:size][inside]


def _slots(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    key = mix(gram.astype(np.uint64) + np.uint64(1))
    return (key % np.uint64(SLOTS)).astype(np.int64), ((key >> np.uint64(32)) % np.uint64(SLOTS)).astype(np.int64)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            yield batch.slice(at, 500)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each n-gram by language over one partition."""
    totals: dict[str, list] = defaultdict(list)

    def merge(parts: list) -> tuple[np.ndarray, np.ndarray]:
        gram, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return gram, np.bincount(where, np.concatenate([p[1] for p in parts]), len(gram)).astype(np.int64)

    for part in _pieces(batches):
        gram, doc = ngrams(part["text"])
        langs = np.array(part["lang"].to_pylist(), object)[doc]
        for lang in set(part["lang"].to_pylist()):
            totals[lang].append(np.unique(gram[langs == lang], return_counts=True))
            if len(totals[lang]) > 15:
                totals[lang] = [merge(totals[lang])]
    for lang, parts in totals.items():
        gram, n = merge(parts)
        yield pa.record_batch({"lang": pa.array([lang] * len(gram), pa.string()), "gram": pa.array(gram.astype(np.int64)), "n": pa.array(n)})


def learn(texts: DataFrame, typical: float = TYPICAL) -> Filter:
    """Build the filter from rows of ``text`` and ``lang``."""
    counts = (texts.where("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
              .mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    total = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rows = counts.join(total, "lang").where(F.col("n") >= typical * F.col("total")).toPandas()
    languages = sorted(rows["lang"].unique())
    masks = np.zeros((SLOTS, max(1, -(-len(languages) // 64))), np.uint64)
    for i, lang in enumerate(languages):
        for slot in _slots(rows.loc[rows["lang"] == lang, "gram"].to_numpy()):
            masks[slot, i // 64] |= np.uint64(1 << i % 64)
    full = np.array([np.count_nonzero(masks[:, i // 64] & np.uint64(1 << i % 64)) / SLOTS for i in range(len(languages))])
    size = rows.groupby("lang")["total"].first()
    return Filter(languages, masks, full ** 2, languages.index(size.idxmax()) if languages else 0)


def lettered(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def classify(texts: pa.Array, known: Filter) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; the score is the winner's share of all corrected hits."""
    n = len(texts)
    has_letter = np.array([lettered(t.as_py()) for t in texts], bool)
    if not known.languages:
        return [UNKNOWN] * n, np.zeros(n)
    gram, doc = ngrams(texts)
    one, two = _slots(gram)
    total = np.bincount(doc, minlength=n)
    hits = np.empty((n, len(known.languages)))
    for i, wrong in enumerate(known.wrong):
        mask = known.masks[:, i // 64]
        held = (mask[one] & mask[two]) >> np.uint64(i % 64) & np.uint64(1)
        hits[:, i] = (np.bincount(doc, held, n) - wrong * total) / max(1 - wrong, 1e-9)
    hits = np.maximum(hits, 0)
    every, best = hits.sum(axis=1), hits.argmax(axis=1)
    best = np.where(every > 0, best, known.common)
    score = np.where(has_letter & (every > 0), hits.max(axis=1) / np.maximum(every, 1e-9), 0.0)
    return [known.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter)], score


def predict(documents: DataFrame, known: Filter) -> DataFrame:
    """All columns of ``documents``, then ``lang_pred`` and ``score``."""
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _pieces(batches):
            lang, score = classify(part["text"], shared.value)
            kept = [c for c in part.schema.names if c not in ("lang_pred", "score")]
            yield pa.record_batch([*[part[c] for c in kept], pa.array(lang, pa.string()), pa.array(score)], [*kept, "lang_pred", "score"])

    kept = documents.drop("lang_pred", "score")
    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.mapInArrow(guess, schema)


def remainder(divisor: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def held_out_language_id(documents: DataFrame) -> DataFrame:
    """Learn from two thirds of the documents and predict all: ``doc_id``, ``held_out``, ``lang_pred``, ``score``."""
    known = learn(documents.where(remainder(3) != 1))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(remainder(3) == 1, F.lit(False)).alias("held_out"),
                            F.col("text").cast("string").alias("text"))
    return predict(rows, known).drop("text")


def language_id(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document."""
    return held_out_language_id(spark.read.parquet(f"{tables}/documents.parquet"))
