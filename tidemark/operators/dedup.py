"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_nulls_first(*names: str) -> list[Column]:
    """Sort expressions: each column descending, NULLs first."""
    return [F.col(n).desc_nulls_first() for n in names]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   drop_null_keys: bool = False) -> DataFrame:
    """Keep the first row of each key under ``order``; on a full tie any one.

    Planned as ``row_number() == 1`` so Spark inserts a partial group limit
    before the shuffle: a hot key is cut to one row per input partition on the
    map side and never gathers all its rows in one task.

    With ``drop_null_keys`` rows with a NULL key are dropped first.  The rank
    filter is kept in the plain ``row_number() = 1`` form, which is what lets
    Spark plan the partial limit.
    """
    if drop_null_keys:
        df = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
