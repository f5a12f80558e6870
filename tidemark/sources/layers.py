"""Layer tables: named tables under ``<warehouse>/<layer>/<name>``.

Silver and gold tables are replaced whole on each run.  Stateful tables
(histories, the fact) are published as new versions or by rewriting only the
partitions a run changes, so a failed run never leaves a half-written table
behind and a replayed run writes the same content again.
"""

from __future__ import annotations

import re
import time
import uuid
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import scratch_dir, warehouse_root


def layer_path(spark: SparkSession, layer: str, name: str) -> str:
    return f"{warehouse_root(spark)}/{layer}/{name}"


@lru_cache(maxsize=1)
def _hadoop(context: SparkContext):
    """Hadoop's path class and settings; looking them up takes longer than a rename."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


@lru_cache(maxsize=16)
def _store(context: SparkContext, root: str):
    path_class, settings = _hadoop(context)
    return path_class(f"{root}/").getFileSystem(settings)


def _fs(spark: SparkSession, path: str):
    # All paths with the same scheme and host lie in one store, which is asked for once.
    root = re.match(r"(?:[A-Za-z][\w+.-]*:(?://[^/]*)?)?", path)[0]
    return _store(spark.sparkContext, root), _hadoop(spark.sparkContext)[0](path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def make_dir(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def move_path(spark: SparkSession, src: str, dst: str, make_parent: bool = True) -> bool:
    """Rename ``src``, if it is there, to ``dst``, creating the parent folder of ``dst`` unless it exists."""
    fs, jsrc = _fs(spark, src)
    if not fs.exists(jsrc):
        return False
    if make_parent:
        make_dir(spark, dst.rpartition("/")[0])
    return bool(fs.rename(jsrc, _hadoop(spark.sparkContext)[0](dst)))


def replace_table(df: DataFrame, spark: SparkSession, layer: str, name: str,
                  partition_by: list[str] | None = None, cluster_by: list[str] | None = None) -> DataFrame:
    """Replace layer table ``name`` with ``df`` and return the written table.

    ``cluster_by`` range-partitions the rows before the write, so each table
    partition is written by few tasks (few, large files) while a busy partition
    value is still spread over several tasks by the next clustering column.
    """
    path = layer_path(spark, layer, name)
    if cluster_by:
        df = df.repartitionByRange(*cluster_by)
    # A whole-table replace must not keep partitions the new content lacks.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def append_table(df: DataFrame, spark: SparkSession, layer: str, name: str) -> str:
    path = layer_path(spark, layer, name)
    df.write.mode("append").parquet(path)
    return path


def materialize(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint root and read it back.

    Cuts lineage, so a result used by several writes is computed once and a lost
    executor recomputes nothing upstream.
    """
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Versioned tables -----------------------------------------------------------

_VERSION_PREFIX = "version="


def _new_version_name() -> str:
    return f"{_VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, table: str, back: int = 0) -> str | None:
    """Folder of the newest published version of a versioned table (or the one ``back`` before it), or None."""
    for name in reversed(list_dirs(spark, table)):
        if name.startswith(_VERSION_PREFIX) and path_exists(spark, f"{table}/{name}/_SUCCESS"):
            if not back:
                return f"{table}/{name}"
            back -= 1
    return None


def read_versioned(spark: SparkSession, table: str, schema, back: int = 0) -> DataFrame | None:
    version = latest_version(spark, table, back)
    if version is None:
        return None
    return spark.read.schema(schema).parquet(version)


def publish_version(df: DataFrame, spark: SparkSession, table: str) -> DataFrame:
    """Write ``df`` as a new version of ``table``; readers see it only once the write commits.

    Spark writes ``_SUCCESS`` when the job commits, and readers take the newest
    version holding it, so a failed write is never read.
    """
    path = f"{table}/{_new_version_name()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
