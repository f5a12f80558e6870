"""Loading landing files into the raw log as a file stream.

New landing files arrive as a stream; each micro-batch judges its files against
the listing (declared footer row counts) and the audit, appends the rows of
loadable files to ``bronze_<table>``, appends one audit row per attempted file,
and only then moves the loaded files from ``raw/`` to ``processed/``.  The
stream's checkpoint records which files were seen, and the audit keeps files
from loading twice when a batch is replayed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import parse_payload
from tidemark.plans import loading
from tidemark.sources.landing_files import archive_files
from tidemark.sources.layers import path_exists

#: Landing files are small and a batch has a fixed cost of several jobs, so batches are measured by size.
BATCH_BYTES = 256 * 1024 * 1024


def landing_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Rows of landing files under ``<landing_dir>/raw``, with ``source_file`` the path from ``raw/`` on.

    A batch takes files up to ``max_bytes_per_trigger``, or ``max_files_per_trigger`` files when that is given.
    """
    reader = (spark.readStream.schema(schemas.LANDING_FILE).option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    df = reader.parquet(f"{landing_dir}/raw")
    return df.select(*schemas.LANDING_FILE.fieldNames(),
                     F.regexp_extract(F.col("_metadata.file_path"), r".*/(raw/.*)$", 1).alias("source_file"))


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")


def file_load_writer(listing: DataFrame, audit: DataFrame, state_dir: str, landing_dir: str):
    """``foreachBatch`` function loading the files of each batch whole or not at all."""
    audit_path = f"{state_dir}/ingestion_audit"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        started = _now()
        rows = batch.persist()
        try:
            files = rows.select(F.col("source_file").alias("source_path")).distinct()
            listed = listing.join(files, "source_path", "left_semi")
            seen = audit
            if path_exists(spark, audit_path):
                seen = seen.unionByName(spark.read.schema(schemas.INGESTION_AUDIT).parquet(audit_path))
            outcomes = loading.file_outcomes(listed.join(loading.loaded_paths(seen), "source_path", "left_anti"),
                                             rows).persist()
            loaded = loading.raw_log_rows(rows, outcomes).withColumn("payload", parse_payload("payload"))
            tables = [r["table_name"] for r in outcomes.where("loadable").select("table_name").distinct().collect()]
            for table in tables:
                # One raw-log partition per micro-batch: a replayed batch replaces its own rows.
                (loaded.where(F.col("table_name") == table).drop("table_name")
                 .withColumn("load_batch", F.lit(f"stream-{batch_id:010d}"))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_batch")
                 .parquet(f"{state_dir}/bronze_{table}"))
            loading.audit_rows(outcomes, started, _now()).write.mode("append").parquet(audit_path)
            archive_files(spark, landing_dir, outcomes.where("loadable"))
            outcomes.unpersist()
        finally:
            rows.unpersist()

    return write


def start_file_load(stream: DataFrame, listing: DataFrame, audit: DataFrame, state_dir: str, landing_dir: str,
                    checkpoint: str):
    """Start the file-stream load and process every file available now."""
    return (stream.writeStream.foreachBatch(file_load_writer(listing, audit, state_dir, landing_dir))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def loaded_files(spark: SparkSession, state_dir: str) -> DataFrame:
    """Paths the stream loaded with SUCCESS."""
    audit = spark.read.schema(schemas.INGESTION_AUDIT).parquet(f"{state_dir}/ingestion_audit")
    return loading.loaded_paths(audit).distinct()
