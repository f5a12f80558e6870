"""Mix sources to target weights by temperature.

A source's weight is its share of all tokens, raised to an exponent between 0 (all sources equal) and 1
(sizes as they are), and normalised.  The exponent is found by repeated bisection, as the smallest one at
which no source is read more than ``repeats`` times, or the largest one whose weights reach a target
entropy.  Every turn tries ``TRIES`` exponents in one aggregation over the sources, so the list of
sources never leaves Spark.

The token budget of each source is then spent as whole passes over it and a part of one more.  In every
pass the source's blocks come in another random order, and the documents of a block too; the last pass
takes blocks in its order until the budget is used up, and splits one block at most.

Without a given budget, the smallest one that reads every document at least once is taken.

Defined cases: a missing source is a source of its own; missing texts have no tokens; a source without
any token is read once; repeated rows count as rows; all input columns and rows are kept, and ``n_tokens``,
``copies`` and ``reads`` replace input columns of these names.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize


REPEATS = 4.0
BLOCK_TOKENS = 1 << 18
TRIES = 33
TURNS = 5


def _tokens(text: str):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def choose_exponent(sources: DataFrame, repeats: float = REPEATS, entropy: float | None = None, budget: float | None = None) -> tuple[float, float, float]:
    """The exponent, the sum of the powers at it, and the token budget; ``sources`` has a column ``tokens``."""
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    if not total:
        return 1.0, 1.0, 0.0
    low, high = 0.0, 1.0
    share = F.col("tokens") / total
    for _ in range(TURNS):
        tries = [low + (high - low) * i / (TRIES - 1) for i in range(TRIES)]
        sums = sources.where("tokens > 0").agg(
            F.min(share), F.max(share), *[F.sum(F.pow(share, F.lit(a))) for a in tries],
            *[F.sum(F.pow(share, F.lit(a)) * F.log(share)) for a in tries]).first()
        least, most, powers, logs = sums[0], sums[1], sums[2:2 + TRIES], sums[2 + TRIES:]

        def fits(i: int) -> bool:
            if entropy is not None:
                return math.log(powers[i]) - tries[i] * logs[i] / powers[i] < entropy
            spent = budget / total / powers[i] if budget else most ** (1 - tries[i])
            return least ** (tries[i] - 1) * spent <= repeats

        # Too even below the bound, uneven enough from it on.
        at = next((i for i in range(TRIES) if fits(i)), TRIES - 1)
        low, high = tries[max(at - 1, 0)], tries[at]
    exponent, power = (low, powers[max(at - 1, 0)]) if entropy is not None else (high, powers[at])
    return exponent, power, float(budget or total * power * most ** (1 - exponent))


def mix_sources(documents: DataFrame, repeats: float = REPEATS, entropy: float | None = None, budget: float | None = None, seed: int = 0) -> DataFrame:
    """The documents with ``n_tokens``, ``copies`` (how often each is read) and ``reads``.

    ``reads`` holds a pass, a block key and a key within the block for each copy; exploded and sorted by
    them, it is the reading order of the mixture.
    """
    spark = documents.sparkSession
    kept = [c for c in documents.columns if c not in ("n_tokens", "copies", "reads")]
    # Input columns travel in a struct, so that none clashes with a name used here.
    rows = documents.select(F.struct(*kept).alias("row"), "doc_id", "source", _tokens("text").alias("n_tokens"))
    sources = materialize(rows.groupBy(F.col("source").alias("of")).agg(F.sum("n_tokens").alias("tokens")), spark, "sources")
    exponent, power, budget = choose_exponent(sources, repeats, entropy, budget)
    total = sources.agg(F.sum("tokens")).first()[0] or 1
    quota = F.lit(budget) * F.pow(F.col("tokens") / total, F.lit(exponent)) / power
    sources = sources.withColumn("quota", F.when(F.col("tokens") > 0, quota).otherwise(0.0)).select(
        "of", F.when(F.col("tokens") > 0, F.floor(F.col("quota") / F.col("tokens") + 1e-6)).otherwise(1).alias("passes"),
        F.ceil(F.greatest("tokens", F.lit(1)) / BLOCK_TOKENS).alias("blocks"), "tokens", "quota")
    sources = sources.withColumn("rest", F.greatest(F.col("quota") - F.col("passes") * F.col("tokens"), F.lit(0.0)))
    sources = materialize(sources, spark, "source-quotas")

    place = F.xxhash64(F.lit(seed), "doc_id", "n_tokens")
    dealt = rows.join(sources, rows["source"].eqNullSafe(sources["of"])).withColumn("block", F.pmod(place, "blocks"))
    key = F.xxhash64(F.lit(seed), F.col("passes") + 1, "source", "block")
    sums = dealt.groupBy("source", "block", "passes", "rest").agg(F.sum("n_tokens").alias("size")).withColumn("key", key)
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("key", "block"))
    sums = materialize(sums.select(F.col("source").alias("in_source"), F.col("block").alias("in_block"), (F.col("rest") - upto + F.col("size")).alias("room"), "size"),
                       spark, "source-blocks")
    dealt = dealt.join(sums, dealt["source"].eqNullSafe(sums["in_source"]) & (dealt["block"] == sums["in_block"]))
    within = F.xxhash64(F.lit(seed), F.col("passes") + 1, "doc_id", "n_tokens")
    # Only the one block that the budget splits needs a running sum over its documents.
    split = dealt.where("room > 0 and room < size").withColumn("key", within)
    before = F.sum("n_tokens").over(Window.partitionBy("source", "block").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    split = split.withColumn("copies", F.col("passes") + (before <= F.col("room")).cast("long")).drop("key")
    whole = dealt.where("not (room > 0 and room < size)").withColumn("copies", F.col("passes") + (F.col("room") > 0).cast("long"))
    reads = F.transform(F.sequence(F.lit(1).cast("long"), F.col("copies")), lambda p: F.struct(
        p.alias("pass"), F.xxhash64(F.lit(seed), p, "source", "block").alias("block_key"), F.xxhash64(F.lit(seed), p, "doc_id", "n_tokens").alias("key")))
    out = whole.unionByName(split)
    return out.select("row.*", "n_tokens", "copies", F.when(F.col("copies") > 0, reads).otherwise(F.array().cast("array<struct<pass:bigint,block_key:bigint,key:bigint>>")).alias("reads"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How often, and in which order, a mixture with at most four passes reads each document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(documents).drop("text")
