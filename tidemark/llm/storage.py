"""Intermediate tables of long jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import layers

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back; its shuffle files go once it is written.

    Without that, the shuffle files of all steps of a job would stay on the executors' disks until the
    driver happens to collect garbage.
    """
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        return layers.materialize(df, spark, purpose)
    finally:
        spark.conf.set(_CLEANUP, before)
