"""Declarative data checks.  Each returns its violations; an empty result passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _text(c: str):
    return F.col(c).cast("string")


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(_text(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where("occurrences > 1")
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def check_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """NULL count of each column in one pass over the table; passes when it is 0."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns]))
    return counts.select(pairs.alias("p")).select(
        F.lit(table).alias("table_name"), "p.column_name", F.col("p.null_rows").cast("bigint").alias("null_rows"),
        (F.col("p.null_rows") == 0).alias("passed"))


def check_relationships(child: DataFrame, child_table: str, child_column: str,
                        parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child values that no parent row holds, with the number of child rows holding each.

    Child values are counted before the anti-join (map-side partial
    aggregation), so the join sees one row per distinct value.
    """
    values = (child.where(F.col(child_column).isNotNull())
              .groupBy(F.col(child_column).alias("_v")).agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(parent_column).alias("_v"))
    missing = values.join(parents, "_v", "left_anti")
    return missing.select(
        F.lit(child_table).alias("child_table"), F.lit(child_column).alias("child_column"),
        F.col("_v").cast("string").alias("value"), F.col("child_rows").cast("bigint").alias("child_rows"))


def check_accepted_values(df: DataFrame, table: str, column: str, accepted: Sequence) -> DataFrame:
    """Non-NULL values outside ``accepted`` (exact comparison), with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(_text(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
    )
