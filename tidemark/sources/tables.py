"""Reading the engine's input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.session import configure


def table_path(root: str, name: str) -> str:
    """Location of input table ``name`` under ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``root`` with its declared schema; never infers."""
    configure(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))
