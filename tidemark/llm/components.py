"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node reachable) for every node in ``links`` (``a``, ``b``).

    Large-star and small-star steps alternate: each hangs a node's neighbours on the least of them.
    The number of turns grows with the logarithm of a component's size.  Minima are written before
    they are joined, so that Spark can split the neighbours of a much-linked node over several tasks.
    """
    spark = links.sparkSession
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), spark, "links")
    while True:
        # Done when every node hangs on one other, on which nothing but nodes hang.
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)).distinct())
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")).where("up > 0 and n > 1").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        both = edges.union(edges.select("b", "a"))
        least = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), spark, "least")
        large = materialize(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct(), spark, "links")
        least = materialize(large.groupBy("a").agg(F.min("b").alias("root")), spark, "least")
        small = large.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = materialize(small.union(least.select("a", "root")).distinct(), spark, "links")
