"""Tables that change together.

Each write puts a table into a new folder.  What readers see is decided by one record that names the folder of
every table in the set; publishing that record is a single commit, so they see either all new tables or none.
Folders that no record names any more may be expired once their readers are done.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.schemas import _schema
from tidemark.sources.layers import layer_path, publish_version, read_versioned

_RECORD = _schema("table_name string, path string")


def _in_force(spark: SparkSession, name: str) -> dict[str, str]:
    record = read_versioned(spark, layer_path(spark, name, "in-force"), _RECORD)
    return {r.table_name: r.path for r in record.collect()} if record is not None else {}


def publish_together(spark: SparkSession, name: str, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> None:
    """Write all ``tables`` of the set ``name``, then publish them at once; tables not given stay as they are."""
    paths = _in_force(spark, name)
    for table, df in tables.items():
        path = f"{layer_path(spark, name, table)}/{uuid.uuid4().hex}"
        df.write.partitionBy(*(partition_by or {}).get(table, [])).parquet(path)
        paths[table] = path
    publish_version(spark.createDataFrame(sorted(paths.items()), _RECORD).coalesce(1), spark, layer_path(spark, name, "in-force"))


def read_published(spark: SparkSession, name: str, table: str, schema: StructType) -> DataFrame | None:
    """The published state of a table in the set, or None before its first publication."""
    path = _in_force(spark, name).get(table)
    return spark.read.schema(schema).parquet(path) if path else None
