"""Tables kept as one immutable folder per day, and a small published list of the folders in force.

A run writes the days it changes to new folders and then publishes a new list in one step.  Days that
lost all their rows leave the list; all other days keep their folders, so nothing is copied, and a run
that fails half-way changes nothing that readers see.

Beside the rows lie the hashes of their keys.  A merge reads these, eight bytes a row, to see
which days hold a row that it replaces, and opens no others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.sources.layers import list_dirs, publish_version, read_versioned

_LIST = "day string, folder string"
_DAY = "day="
_NO_DAY = "none"
_KEYS = "-keys"
_KEY_ROWS = "key long, day string, folder string"


def day_name(timestamp: str) -> Column:
    """Name of the day a row is kept under."""
    return F.coalesce(F.date_format(timestamp, "yyyy-MM-dd"), F.lit(_NO_DAY))


def _folders(spark: SparkSession, table: str, back: int = 0) -> dict[str, str] | None:
    listed = read_versioned(spark, f"{table}/days", _schema(), back)
    # One entry for each calendar day.
    return None if listed is None else {r["day"]: r["folder"] for r in listed.collect()}


def _schema() -> StructType:
    return StructType.fromDDL(_LIST)


def read_days(spark: SparkSession, table: str, schema: StructType, days: set[str] | None = None, back: int = 0) -> DataFrame | None:
    """Rows of the published table, or of some of its days; None when nothing was published yet.

    ``back`` reads the state that was in force so many publications earlier.
    """
    folders = _folders(spark, table, back)
    if folders is None:
        return None
    paths = [f"{table}/{folder}/{_DAY}{day}" for day, folder in sorted(folders.items()) if days is None or day in days]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def changed_days(spark: SparkSession, table: str) -> set[str]:
    """Days that the latest publication wrote anew, added or removed."""
    before, after = _folders(spark, table, 1) or {}, _folders(spark, table) or {}
    return {day for day in before.keys() | after.keys() if before.get(day) != after.get(day)}


def days_holding(spark: SparkSession, table: str, keys: DataFrame) -> set[str]:
    """Days of the published table that hold one of ``keys`` (its only column); at most some days too many."""
    folders = _folders(spark, table)
    if not folders:
        return set()
    held = spark.read.schema(_KEY_ROWS).parquet(*sorted({f"{table}/{folder}{_KEYS}" for folder in folders.values()}))
    found = held.join(keys.select(F.xxhash64(*keys.columns).alias("key")), "key", "left_semi").select("day", "folder").distinct()
    # A run's folder also has keys of days that a later run has replaced.
    return {r["day"] for r in found.collect() if folders.get(r["day"]) == r["folder"]}


def write_days(rows: DataFrame, spark: SparkSession, table: str, timestamp: str, key: str, changed: set[str] | None = None) -> None:
    """Replace the days ``changed`` (all, when None) with ``rows`` and publish the result."""
    folder = f"run-{uuid.uuid4().hex}"
    (rows.withColumn("day", day_name(timestamp)).repartitionByRange("day", key)
     .write.partitionBy("day").parquet(f"{table}/{folder}"))
    keys = spark.read.schema(StructType([rows.schema[key], StructField("day", StringType())])).parquet(f"{table}/{folder}")
    keys.select(F.xxhash64(key).alias("key"), "day", F.lit(folder).alias("folder")).write.parquet(f"{table}/{folder}{_KEYS}")
    kept = {} if changed is None else {d: f for d, f in (_folders(spark, table) or {}).items() if d not in changed}
    written = {name.removeprefix(_DAY): folder for name in list_dirs(spark, f"{table}/{folder}") if name.startswith(_DAY)}
    publish_version(spark.createDataFrame(sorted((kept | written).items()), _schema()).coalesce(1), spark, f"{table}/days")
