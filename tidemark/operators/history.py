"""Type 2 history, upserts and incremental selection on plain Parquet tables.

Parquet has no MERGE, so each operation is a join plus a union whose result is
published as a new table version by the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import to_ts

VALID_FROM = "dbt_valid_from"
VALID_TO = "dbt_valid_to"


def current_versions(history: DataFrame, valid_to: str = VALID_TO) -> DataFrame:
    """Rows whose validity is open-ended."""
    return history.where(F.col(valid_to).isNull())


def scd2_merge(history: DataFrame, source: DataFrame, key: str, run_ts,
               updated_at: str = "updated_at") -> DataFrame:
    """Advance a timestamp-strategy type 2 history by one run.

    ``source`` holds at most one row per key: the current state.  A key's open
    version is its open row with the greatest start; other rows pass through.

    * no open version, key in source: open a version from ``updated_at`` (from
      ``run_ts`` if the key has closed versions and ``updated_at`` does not pass
      their latest end, so a returning key never repeats a start);
    * ``updated_at`` later than the open version's start: close it there and open
      the source row from that time;
    * equal, earlier or NULL ``updated_at``: nothing changes;
    * open version whose key left the source: close it at ``run_ts``.

    Only open versions take part in the join, so a key with a long history adds
    nothing to the shuffle beyond its one open row and one closed-end maximum.
    """
    run_ts = to_ts(run_ts)
    cols = source.columns
    hist_cols = cols + [VALID_FROM, VALID_TO]
    history = history.select(*hist_cols)

    open_rows = history.where(F.col(VALID_TO).isNull())
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.col(VALID_FROM).desc_nulls_last()))
    ranked = open_rows.withColumn("_open_rank", rank)
    open_version = ranked.where("_open_rank = 1").drop("_open_rank")
    other_open = ranked.where("_open_rank > 1").drop("_open_rank")
    closed = history.where(F.col(VALID_TO).isNotNull())
    closed_end = closed.groupBy(key).agg(F.max(VALID_TO).alias("_closed_end"))

    o = open_version.select(F.col(key), F.struct(*[F.col(c) for c in hist_cols]).alias("o"))
    s = source.select(F.col(key), F.struct(*[F.col(c) for c in cols]).alias("s"))
    joined = o.join(s, key, "full_outer").join(closed_end, key, "left")

    has_o, has_s = F.col("o").isNotNull(), F.col("s").isNotNull()
    s_updated = F.col(f"s.{updated_at}")
    advanced = has_o & has_s & (s_updated > F.col(f"o.{VALID_FROM}"))
    new_key = ~has_o & has_s
    closing_end: Column = (
        F.when(advanced, s_updated)
        .when(~has_s, run_ts)
        .otherwise(F.col(f"o.{VALID_TO}"))
    )
    old_rows = joined.where(has_o).select(
        *[F.col(f"o.{c}").alias(c) for c in cols],
        F.col(f"o.{VALID_FROM}").alias(VALID_FROM),
        closing_end.alias(VALID_TO),
    )
    returning = F.col("_closed_end").isNotNull() & (s_updated.isNull() | (s_updated <= F.col("_closed_end")))
    new_start = F.when(new_key & returning, run_ts).otherwise(s_updated)
    new_rows = joined.where(advanced | new_key).select(
        *[F.col(f"s.{c}").alias(c) for c in cols],
        new_start.alias(VALID_FROM),
        F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
    )
    return closed.unionByName(other_open).unionByName(old_rows).unionByName(new_rows)


def high_water_mark(target: DataFrame, column: str, floor: str = "1900-01-01 00:00:00") -> Column:
    """The greatest ``column`` in ``target``, or ``floor`` when it is empty, as a scalar subquery."""
    return target.select(F.coalesce(F.max(column), to_ts(floor))).scalar()


def incremental_rows(staged: DataFrame, target: DataFrame, key: str, time_col: str) -> DataFrame:
    """Staged rows newer than the target's high-water mark, or whose key the target lacks.

    ``time_col`` must be strictly greater than the mark; a NULL time only enters
    through the unseen-key branch.  The mark is a scalar subquery evaluated once.
    Staged rows are read once and tagged by a left join with the target's
    distinct keys (partially aggregated, so repeated target rows never fan out).
    """
    mark = high_water_mark(target, time_col)
    known = target.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))
    tagged = staged.join(known, key, "left")
    return tagged.where((F.col(time_col) > mark) | F.col("_known").isNull()).drop("_known")


def merge_upsert(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Replace target rows whose key is in ``delta`` and insert the rest; never deletes."""
    return target.join(delta.select(key), key, "left_anti").unionByName(delta)
