"""Score texts with a hidden Markov language model trained on the corpus.

A latent state emits a word class, and the class emits the word.  A class is a fixed function of a
word's first and last letters, so the model's tables have a fixed size; the word's share within its
class comes from exact counts over all training words and grows with the corpus.

Training is Baum-Welch: every partition computes expected counts with the forward-backward
recursion, Spark adds them up, and the next parameters follow.  The first ``WARM`` rounds read a
fixed share of the training documents to place the states, the last ``FULL`` rounds read all.  For
training, texts are cut into pieces of ``PIECE`` tokens; scoring runs the scaled forward recursion over
whole texts and gives their exact likelihood under the model.

Every text ends with an end token.  A word never seen in training has count 0 and shares the weight of
one unseen word of its class (or of the whole vocabulary, for the base score).

Defined cases: a missing or empty text is its end token alone; a missing ``doc_id`` is neither
learned from nor held out; with nothing to learn from all words are unseen; extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize
from tidemark.llm.words import Words, ids_back, ids_of, in_blocks, member, mix, signed, unsigned, words_of

STATES = 6
CLASSES = 4096
#: The end token is a class of its own.
END = CLASSES
PIECE = 256
WARM, WARM_SHARE, FULL = 6, 8, 2
BLOCK_DOCS = 1000


class Model(NamedTuple):
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def first_model(seed: int = 1) -> Model:
    """States that last and differ at random; training gives them a meaning."""
    rng = np.random.default_rng(seed)
    emit = rng.gamma(0.5, size=(STATES, CLASSES + 1)) + 0.01
    return Model(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.02 / STATES) + 0.98 * np.eye(STATES),
                 emit / emit.sum(axis=1, keepdims=True))


def classes_of(words: Words) -> np.ndarray:
    """The class of each word, from its first two and last three bytes."""
    size = words.end - words.start
    out = np.zeros(len(size), np.uint64)
    for i in (0, 1):
        out = out * np.uint64(257) + np.where(size > i, words.data[np.minimum(words.start + i, words.end - 1)], 0).astype(np.uint64)
    for i in (1, 2, 3):
        out = out * np.uint64(257) + np.where(size >= i, words.data[np.maximum(words.end - i, words.start)], 0).astype(np.uint64)
    return (mix(out + np.uint64(1)) % np.uint64(CLASSES)).astype(np.int64)


def _with_end(words: Words, values: np.ndarray, end: float) -> tuple[np.ndarray, np.ndarray]:
    """Values of all tokens, each text followed by its end token, and the bounds of each text."""
    docs = len(words.first) - 1
    return np.insert(values, words.first[1:], end), words.first + np.arange(docs + 1)


class _Steps:
    """Sequences side by side: step ``t`` of all that are longer than ``t`` stands in one stretch."""

    def __init__(self, bounds: np.ndarray, values: np.ndarray) -> None:
        size = np.diff(bounds)
        self.order = np.argsort(-size, kind="stable")
        self.active = len(size) - np.searchsorted(np.sort(size), np.arange(size.max(initial=0)), "right")
        self.at = np.concatenate([[0], np.cumsum(self.active)])
        begin = bounds[:-1][self.order]
        step = np.repeat(np.arange(len(self.active)), self.active)
        row = np.arange(self.at[-1]) - self.at[step]
        self.value = values[begin[row] + step]


def log10_likelihood(model: Model, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Exact log10 likelihood of each sequence of classes, by the scaled forward recursion."""
    steps = _Steps(bounds, classes)
    emit = np.ascontiguousarray(model.emit.T)
    total = np.zeros(len(bounds) - 1)
    state = np.tile(model.start, (len(total), 1))
    for t, n in enumerate(steps.active):
        state = (state[:n] @ model.move if t else state[:n]) * emit[steps.value[steps.at[t]:steps.at[t + 1]]]
        scale = state.sum(axis=1)
        total[:n] += np.log10(scale)
        state = state / scale[:, None]
    out = np.empty(len(total))
    out[steps.order] = total
    return out


def expected_counts(model: Model, classes: np.ndarray, bounds: np.ndarray) -> Model:
    """Expected starts, moves and emissions over all sequences (forward-backward)."""
    steps = _Steps(bounds, classes)
    emit = np.ascontiguousarray(model.emit.T)[steps.value]
    ahead = np.empty_like(emit)
    for t, n in enumerate(steps.active):
        here = slice(steps.at[t], steps.at[t + 1])
        now = (ahead[steps.at[t - 1]:steps.at[t - 1] + n] @ model.move if t else np.tile(model.start, (n, 1))) * emit[here]
        ahead[here] = now / now.sum(axis=1, keepdims=True)
    move = np.zeros_like(model.move)
    back = np.ones((0, STATES))
    post = np.empty_like(emit)
    for t in range(len(steps.active) - 1, -1, -1):
        n, here = steps.active[t], slice(steps.at[t], steps.at[t + 1])
        if len(back) < n:
            back = np.concatenate([back, np.ones((n - len(back), STATES))])
        now = ahead[here] * back
        post[here] = now / now.sum(axis=1, keepdims=True)
        if t:
            before = ahead[steps.at[t - 1]:steps.at[t - 1] + n]
            after = back * emit[here]
            weight = 1 / ((before @ model.move) * after).sum(axis=1)
            move += model.move * ((before * weight[:, None]).T @ after)
            back = after @ model.move.T
            back /= back.sum(axis=1, keepdims=True)
    seen = np.stack([np.bincount(steps.value, post[:, s], CLASSES + 1) for s in range(STATES)])
    return Model(post[:steps.active[0]].sum(axis=0) if len(steps.active) else np.zeros(STATES), move, seen)


def _pieces(batches: Iterator[pa.RecordBatch], rows: int = BLOCK_DOCS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _cut(bounds: np.ndarray) -> np.ndarray:
    """Bounds of the pieces that training reads."""
    size = np.diff(bounds)
    parts = -(-size // PIECE)
    which = np.repeat(np.arange(len(size)), parts)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.append(bounds[which] + nth * PIECE, bounds[-1])


def _round(texts: DataFrame, model: Model) -> Model:
    """One round of Baum-Welch over all rows of ``text``."""
    sizes = [m.size for m in model]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(sizes))
        for part in _pieces(batches):
            words = words_of(part["text"], lower=True)
            classes, bounds = _with_end(words, classes_of(words), END)
            total += np.concatenate([m.ravel() for m in expected_counts(model, classes, _cut(bounds))])
        cell = np.flatnonzero(total)
        yield pa.record_batch({"cell": pa.array(cell), "n": pa.array(total[cell])})

    rows = texts.mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(sum(sizes))
    total[rows["cell"].to_numpy(np.int64)] = rows["n"].to_numpy()
    start, move, emit = (x.reshape(m.shape) for x, m in zip(np.split(total, np.cumsum(sizes)[:-1]), model))
    # A little of the average keeps every class possible in every state.
    emit = emit + (emit.sum(axis=0) + 1 / CLASSES) * 1e-3
    share = lambda x: (x + 1e-3) / (x + 1e-3).sum(axis=-1, keepdims=True)
    return Model(share(start), share(move), emit / emit.sum(axis=1, keepdims=True))


def train(texts: DataFrame) -> Model:
    """Fit the model to rows of ``doc_id`` and ``text``."""
    model = first_model()
    few = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(WARM_SHARE)) == 0)
    for turn in range(WARM + FULL):
        model = _round((few if turn < WARM else texts).select("text"), model)
    return model


def _word_rows(table: pa.Table) -> pa.Table:
    """Each distinct word of a block with its count in training documents."""
    words = words_of(table["text"], lower=True)
    key, where = np.unique(words.key, return_inverse=True)
    learned = table["learned"].combine_chunks().to_numpy(zero_copy_only=False)
    n = np.bincount(where, learned[words.doc], len(key)).astype(np.int64)
    return pa.table({"key": signed(key), "block": pa.array(np.full(len(key), table["block"][0].as_py())), "n": pa.array(n)})


def _count_rows(table: pa.Table, shared: pa.Table) -> pa.Table:
    """Per text: tokens, known words and the sum of log10(count + 1); per block: words and tokens by class."""
    words = words_of(table["text"], lower=True)
    learned = table["learned"].combine_chunks().to_numpy(zero_copy_only=False)
    key, one, where = np.unique(words.key, return_index=True, return_inverse=True)
    here = np.bincount(where, learned[words.doc], len(key)).astype(np.int64)
    count, mine = here.copy(), here > 0
    order = np.argsort(far := unsigned(shared["key"]))
    held, at = member(key, far[order])
    if len(order):
        count[held] = shared["total"].combine_chunks().to_numpy()[order][at[held]]
        mine[held] = shared["first"].combine_chunks().fill_null(-1).to_numpy()[order][at[held]] == table["block"][0].as_py()
    kind = classes_of(words)
    sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[words.first])
    n = table.num_rows
    by_class = np.stack([np.bincount(kind[one[mine]], minlength=CLASSES), np.bincount(kind, learned[words.doc], CLASSES)]).astype(np.int64)
    return pa.table({
        "doc_id": ids_back(ids_of(table["doc_id"])), "text": table["text"], "learned": table["learned"],
        "n_tokens": pa.array(np.diff(words.first) + 1), "known": pa.array(sums(count[where] > 0).astype(np.int64)),
        "weight": pa.array(sums(np.log10(count[where] + 1.0))),
        "by_class": pa.array([by_class.ravel().tolist()] + [None] * (n - 1), pa.list_(pa.int64()))})


def score_texts(documents: DataFrame, learned) -> DataFrame:
    """Score every document by a model of those for which the column ``learned`` is true."""
    spark = documents.sparkSession
    rows = documents.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    docs = in_blocks(rows, BLOCK_DOCS, "learned")
    by_key = Window.partitionBy("key")
    shared = (
        docs.groupBy("block").applyInArrow(_word_rows, "key long, block long, n long")
        .select("key", "block", F.sum("n").over(by_key).alias("total"), F.count("*").over(by_key).alias("blocks"),
                F.min(F.when(F.col("n") > 0, F.col("block"))).over(by_key).alias("first"))
        .where("blocks > 1").select("key", "block", "total", "first"))
    shared = materialize(shared, spark, "shared-words")
    counted = materialize(docs.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        _count_rows, "doc_id long, text string, learned boolean, n_tokens long, known long, weight double, by_class array<long>"), spark, "word-counts")
    table = (counted.where("by_class is not null").select(F.posexplode("by_class")).groupBy("pos").agg(F.sum("col").alias("n")).toPandas())
    by_class = np.zeros(2 * CLASSES)
    by_class[table["pos"].to_numpy(np.int64)] = table["n"].to_numpy()
    kinds, tokens = by_class[:CLASSES], by_class[CLASSES:]
    ends = counted.where("learned").count()
    every = int(tokens.sum()) + ends
    vocabulary = int(kinds.sum()) + (ends > 0)
    model = train(counted.where("learned").select("doc_id", "text"))
    share = np.append(np.log10(tokens + kinds + 1), 0.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _pieces(batches):
            words = words_of(part["text"], lower=True)
            classes, bounds = _with_end(words, classes_of(words), END)
            within = np.diff(np.concatenate([[0], np.cumsum(share[classes])])[bounds])
            out = log10_likelihood(model, classes, bounds) - within + part["weight"].to_numpy()
            yield pa.record_batch([*(part[c] for c in part.schema.names if c != "text"), pa.array(out)],
                                  [*(c for c in part.schema.names if c != "text"), "score"])

    scored = counted.select("doc_id", "text", "n_tokens", "known", "weight").mapInArrow(
        score, "doc_id long, n_tokens long, known long, weight double, score double")
    return scored.select(
        "doc_id", "n_tokens", (F.col("known") + int(ends > 0)).alias("n_known"), F.lit(every).cast("long").alias("train_tokens"),
        (F.col("weight") + math.log10(ends + 1) - F.col("n_tokens") * math.log10(every + vocabulary + 1)).alias("base_score"), "score")


def hidden_markov_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score of every document; every seventh, by a hash of its id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    out = score_texts(spark.read.parquet(f"{tables}/documents.parquet"), ~held_out)
    return out.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
