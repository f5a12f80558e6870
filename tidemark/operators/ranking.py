"""A global 1-based row number that does not funnel all rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.layers import materialize


def global_row_number(df: DataFrame, order_col: str, name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row by ``order_col`` ascending (ties broken arbitrarily).

    Rows are range-partitioned by ``order_col`` and the range of each row is
    written once (so a recomputation cannot move a row to another range); rows
    are numbered within their range, and each range adds the row count of all
    ranges before it.  Only one count per range reaches the driver, so the
    numbering scales with the data instead of running in a single task as an
    unpartitioned window would.
    """
    spark = df.sparkSession
    ranged = materialize(
        df.repartitionByRange(order_col).withColumn("_range", F.spark_partition_id()), spark, "ranges")
    counts = {r["_range"]: r["n"] for r in ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = {}, 0
    for rng in sorted(counts):
        offsets[rng] = total
        total += counts[rng]
    offset = F.lit(0)
    if offsets:
        offset = F.create_map(*[x for k, v in offsets.items() for x in (F.lit(k), F.lit(v))])[F.col("_range")]
    w = Window.partitionBy("_range").orderBy(order_col)
    return ranged.withColumn(name, (F.row_number().over(w) + offset).cast("int")).drop("_range")
