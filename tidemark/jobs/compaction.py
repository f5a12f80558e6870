"""Merging small landing files into few large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark import schemas
from tidemark.plans import loading
from tidemark.session import configure
from tidemark.sources.layers import materialize
from tidemark.sources.table_sets import publish_together, read_published
from tidemark.sources.tables import read_table

#: The merged files, and the list of small files whose rows they hold, published together.
LANDING_SET = "landing-merged"
_MERGED = StructType([*schemas.LANDING_RECORDS.fields, StructField("table_name", StringType())])
_COVERED = schemas._schema("source_file string")


def compact_landing(spark: SparkSession, landing: DataFrame, audit: DataFrame, rows_per_file: int = 1_000_000) -> DataFrame:
    """Merge the rows of loaded landing files; returns small files and rows by table and landing hour.

    The small files stop counting in the moment the merged ones are published, in one commit.  A run that fails before
    that changes nothing for readers, and one that is repeated after it merges the same rows again into a new state.
    """
    records = loading.loaded_records(landing, audit)
    counts = materialize(loading.file_counts(records), spark, "landing-file-counts")
    publish_together(spark, LANDING_SET, {
        "records": loading.in_few_files(records, counts, rows_per_file),
        "covered": records.select("source_file").distinct(),
    }, {"records": loading.LANDING_HOUR})
    return counts


def merged_records(spark: SparkSession) -> DataFrame | None:
    """Rows of the merged files; None before the first compaction."""
    return read_published(spark, LANDING_SET, "records", _MERGED)


def landed_records(spark: SparkSession, landing: DataFrame) -> DataFrame:
    """All landing rows, each once: from merged files where there are some, else from the small files ``landing``."""
    merged = merged_records(spark)
    if merged is None:
        return landing
    covered = read_published(spark, LANDING_SET, "covered", _COVERED)
    return merged.select(*landing.columns).union(landing.join(covered, "source_file", "left_anti").select(*landing.columns))


def landing_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Files before and after merging the loaded landing files, by table and landing hour, with the rows read back."""
    configure(spark, root)
    before = compact_landing(spark, read_table(spark, root, "landing_records"), read_table(spark, root, "ingestion_audit"))
    after = merged_records(spark).withColumn("_file", F.col("_metadata.file_path")).groupBy(*loading.LANDING_HOUR).agg(
        F.count("*").alias("row_count"), F.count_distinct("_file").alias("files_after"))
    return before.drop("row_count").join(after, loading.LANDING_HOUR).select(*loading.LANDING_HOUR, "files_before", "row_count", "files_after")
