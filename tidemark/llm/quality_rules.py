"""Quality rules whose cutoffs carry a guarantee: few good documents are rejected.

Every document gets a few shares (symbols, repeated lines, repeated words, capitals, digits).  In
each stratum (language) the cutoffs of all shares are lowered step by step, in an order that the
labelled low-quality and the unlabelled documents set: first where a step catches most of the former
for few of the latter.  Labelled good documents take no part in that and serve as a holdout; only
where hardly any document is unlabelled, a tenth of them goes to the unlabelled side instead.  A
further step is taken only while an exact binomial test rejects "the cutoffs together reject more
than ``FALSE_REJECTION`` of good documents".  Trying in a fixed order costs no significance, so only
the strata divide ``RISK`` (Bonferroni).  A stratum with too few labels gets no cutoff: with four
strata, it needs 217 good ones.

Counts over labelled documents are histograms of ``BINS`` equal bins, so what is gathered does not
grow with the corpus.

Defined cases: a missing or empty text has no words, fails the base rule and is not kept; missing
language is a stratum of its own; repeated or missing labels count as they are; extra columns are
ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize
from tidemark.llm.words import IS_SPACE, covered, grams, span_keys, words_of

#: At most this share of good documents may be rejected by all cutoffs of a stratum together.
FALSE_REJECTION = 0.02
#: Probability that any cutoff breaks its promise.
RISK = 0.05
BINS = 200
#: Share of documents that each bin counts for besides those in it, so that empty bins favour neither side.
PRIOR = 0.1 / BINS
REPEAT = 5
SHARES = ("symbol_share", "line_share", "repeat_share", "capital_share", "digit_share")

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits")


def _is(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


_SYMBOL, _DIGIT = _is(b"#*$%&|<>"), _is(b"0123456789")
_CAPITAL, _NEWLINE = _is(bytes(range(ord("A"), ord("Z") + 1))), 10


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _repeats(group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether its group holds it twice or more, and whether an equal one came before."""
    order = np.lexsort((key, group))
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = (key[order][1:] == key[order][:-1]) & (group[order][1:] == group[order][:-1])
    twice, again = np.empty(len(key), bool), np.empty(len(key), bool)
    twice[order], again[order] = same[:-1] | same[1:], same[:-1]
    return twice, again


def count_text(texts: pa.Array) -> dict[str, np.ndarray]:
    """Word, character, line and repetition counts of each text."""
    words = words_of(texts)
    data, bounds = words.data, words.bounds
    solid = ~IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    broken = np.flatnonzero(data == _NEWLINE)
    start = np.unique(np.concatenate([bounds[:-1], broken + 1]))
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))
    end -= (data[end - 1] == _NEWLINE) & (end > start)
    filled = np.concatenate([[0], np.cumsum(solid)])
    full = filled[end] > filled[start]
    start, end = start[full], end[full]
    line_doc = np.searchsorted(bounds, start, "right") - 1
    _, again = _repeats(line_doc, span_keys(data, start, end))
    key, inside = grams(words, REPEAT)
    at = np.flatnonzero(inside)
    twice, _ = _repeats(words.doc[at], key[at])
    repeated = covered(at[twice], REPEAT, len(words.key))
    n = len(bounds) - 1
    return {
        "n_words": np.diff(words.first), "word_chars": _sums(solid & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": _sums(_SYMBOL[data], bounds), "n_dup_lines": np.bincount(line_doc[again], minlength=n),
        "n_repeat_words": _sums(repeated, words.first), "n_lines": np.bincount(line_doc, minlength=n),
        "n_capitals": _sums(_CAPITAL[data], bounds), "n_digits": _sums(_DIGIT[data], bounds)}


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            counts = count_text(part["text"])
            yield pa.record_batch({"doc_id": part["doc_id"], "stratum": part["stratum"],
                                   **{c: pa.array(counts[c].astype(np.int64)) for c in _COUNTS}})


def text_counts(documents: DataFrame) -> DataFrame:
    """Counts and shares of every document, with the base rule's verdict."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang"), F.lit("")).alias("stratum"),
                            F.col("text").cast("string").alias("text"))
    rows = rows.mapInArrow(_count, "doc_id long, stratum string, " + ", ".join(f"{c} long" for c in _COUNTS))
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return rows.withColumns({
        "symbol_share": share("n_symbols", "word_chars"), "line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"), "capital_share": share("n_capitals", "word_chars"),
        "digit_share": share("n_digits", "word_chars"),
        "base_failed": F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")})


def tail(rejected: int, total: int, rate: float) -> float:
    """Probability of at most ``rejected`` among ``total`` when each is rejected with ``rate``."""
    if rejected >= total:
        return 1.0
    k = np.arange(rejected + 1)
    choose = np.cumsum(np.concatenate([[0.0], np.log((total - k[1:] + 1) / k[1:])]))
    return float(min(1.0, np.exp(choose + k * math.log(rate) + (total - k) * math.log1p(-rate)).sum()))


def strictest(counts: np.ndarray, rate: float, risk: float) -> int | None:
    """The lowest rank that may be rejected together with all above it, or None."""
    total, above, best = int(counts.sum()), 0, None
    for i in range(len(counts) - 1, 0, -1):
        above += int(counts[i])
        if above > rate * total or tail(above, total, rate) > risk:
            break
        best = i
    return best


def rejection_order(low: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Rank of each bin of each share: the highest is rejected first, 0 never.

    A share's bins go from the top down, in stretches that catch the most low-quality documents for
    each other document; the stretches of all shares are merged by that ratio.
    """
    gain, cost = (np.cumsum((c / max(1, c[0].sum()) + PRIOR)[:, ::-1], axis=1)[:, ::-1] for c in (low, other))
    gain, cost = (np.pad(c, ((0, 0), (0, 1))) for c in (gain, cost))
    worth = np.zeros(low.shape)
    for s in range(len(low)):
        end = BINS
        while end > 1:
            ratio = (gain[s, 1:end] - gain[s, end]) / (cost[s, 1:end] - cost[s, end])
            start = 1 + int(ratio.argmax())
            # Rounding must not put a stretch before the one above it.
            worth[s, start:end] = min(ratio.max(), worth[s, end] if end < BINS else np.inf)
            end = start
    share, bin_ = np.divmod(np.arange(low.size), BINS)
    order = np.lexsort((-bin_, share, -worth.ravel()))
    order = order[bin_[order] > 0]
    rank = np.zeros(low.size, np.int32)
    rank[order] = np.arange(len(order), 0, -1)
    return rank


def _bin(share: str) -> F.Column:
    return F.least(F.floor(F.col(share) * BINS), F.lit(BINS - 1)).cast("int")


#: The good documents that may stand in for unlabelled ones.
_SPARE = "pmod(xxhash64(doc_id), 10) = 0"


def rank_documents(counted: DataFrame, labels: DataFrame) -> DataFrame:
    """``counted`` with each document's ``rank``: the higher, the earlier its stratum's cutoffs reject it.

    ``spared`` tells the good documents that helped to set the order and are no part of the holdout.
    """
    grades = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
    binned = F.explode(F.array(*[F.struct(F.lit(i).alias("share"), _bin(s).alias("bin")) for i, s in enumerate(SHARES)]))
    seen = (
        counted.where("not base_failed").join(grades, "doc_id", "left").where(f"quality is null or quality != 1 or {_SPARE}")
        .select("stratum", "quality", binned.alias("x")).groupBy("stratum", "x.share", "x.bin")
        .agg(F.count_if(F.col("quality") != 1).alias("low"), F.count_if(F.col("quality").isNull()).alias("other"),
             F.count_if(F.col("quality") == 1).alias("spare")))
    # A stratum whose documents are all good has an order too.
    seen = seen.unionByName(counted.select("stratum").distinct().selectExpr("stratum", "0 share", "0 bin", "0L low", "0L other", "0L spare"))

    def ranks(key: tuple, rows: pa.Table) -> pa.Table:
        low, other, spare = np.zeros((3, len(SHARES), BINS))
        for counts, name in ((low, "low"), (other, "other"), (spare, "spare")):
            np.add.at(counts, (rows["share"].to_numpy(), rows["bin"].to_numpy()), rows[name].to_numpy())
        needed = bool(other.sum() < spare.sum())
        return pa.table({"stratum": [key[0].as_py()], "needed": [needed],
                         "ranks": pa.array([rejection_order(low, other + spare if needed else other)], pa.list_(pa.int32()))})

    order = materialize(seen.groupBy("stratum").applyInArrow(ranks, "stratum string, needed boolean, ranks array<int>"),
                        counted.sparkSession, "rejection-order")
    rank = F.greatest(*[F.get("ranks", _bin(s) + i * BINS) for i, s in enumerate(SHARES)])
    return counted.join(order, "stratum", "left").withColumns({"rank": rank, "spared": F.expr(f"needed and {_SPARE}")}).drop("ranks", "needed")


def fit_cutoffs(ranked: DataFrame, labels: DataFrame, false_rejection: float = FALSE_REJECTION, risk: float = RISK) -> DataFrame:
    """``stratum`` and ``cutoff``, the lowest rank that may be rejected there."""
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id"))
    held = ranked.where("not base_failed and not spared").join(good, "doc_id").groupBy("stratum", "rank").count()
    part = risk / max(1, held.agg(F.count_distinct("stratum")).first()[0])

    def cutoff(key: tuple, rows: pa.Table) -> pa.Table:
        counts = np.zeros(len(SHARES) * (BINS - 1) + 1, np.int64)
        counts[rows["rank"].to_numpy()] = rows["count"].to_numpy()
        return pa.table({"stratum": [key[0].as_py()], "cutoff": pa.array([strictest(counts, false_rejection, part)], pa.int32())})

    return held.groupBy("stratum").applyInArrow(cutoff, "stratum string, cutoff int")


def apply_rules(documents: DataFrame, labels: DataFrame, false_rejection: float = FALSE_REJECTION, risk: float = RISK) -> DataFrame:
    """Counts of every document, ``base_failed`` and ``kept``."""
    spark = documents.sparkSession
    ranked = rank_documents(materialize(text_counts(documents), spark, "text-counts"), labels)
    cutoffs = materialize(fit_cutoffs(ranked, labels, false_rejection, risk), spark, "cutoffs")
    rejected = F.coalesce(F.col("rank") >= F.col("cutoff"), F.lit(False))
    return ranked.join(cutoffs, "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~rejected)


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, its text counts and whether the fitted rules keep it."""
    out = apply_rules(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
