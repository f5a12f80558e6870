"""Ordered lookups along each key's rows, for keys that may hold a large share of them.

A window over a whole key puts all its rows into one task.  Here each key is cut into segments of
its order; rows look for their neighbour inside the segment first, and what lies beyond comes from one row for
each segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import hour_bucket
from tidemark.sources.layers import materialize


def nearest(df: DataFrame, key: str, segment: str, order: list[str], value: str, name: str, following: bool = False) -> DataFrame:
    """``df`` with ``name``: the last non-NULL ``value`` before each row of its key, or the next one with ``following``.

    Rows go by ``order``, ascending with NULLs first, and ``segment`` must never fall along it.  ``key`` and
    ``segment`` hold no NULLs.
    """
    outermost, back = (F.min, Column.desc_nulls_last) if following else (F.max, Column.asc_nulls_first)
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    edge = F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("_value")))
    edges = df.groupBy(key, segment).agg(outermost(edge)["_value"].alias("_edge"))
    carried = edges.select(key, segment, F.last("_edge", ignorenulls=True).over(before(key).orderBy(back(F.col(segment)))).alias("_carried"))
    within = F.last(value, ignorenulls=True).over(before(key, segment).orderBy(*[back(F.col(c)) for c in order]))
    found = df.withColumn("_within", within).join(carried, [key, segment])
    return found.select(*df.columns, F.coalesce("_within", "_carried").alias(name))


def _last_started(events: DataFrame, versions: DataFrame, key: str, time: str, start: str, ties: list[str]) -> DataFrame:
    """``events`` with ``version``: of the versions that started by then, the last."""
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    no_tie = [F.lit(None).cast(versions.schema[c].dataType).alias(f"_tie{i}") for i, c in enumerate(ties)]
    version = F.struct(*versions.columns)
    kind = versions.select(version.alias("v")).schema["v"].dataType
    happened = events.where(known).select(
        F.col(key).alias("_key"), F.col(time).alias("_at"), F.lit(1).alias("_is_event"), *no_tie,
        F.struct(*events.columns).alias("_event"), F.lit(None).cast(kind).alias("_version"))
    started = versions.select(
        F.col(key).alias("_key"), F.col(start).alias("_at"), F.lit(0).alias("_is_event"), *[F.col(c).alias(f"_tie{i}") for i, c in enumerate(ties)],
        F.lit(None).cast(happened.schema["_event"].dataType).alias("_event"), version.alias("_version"))
    merged = happened.union(started).withColumn("_hour", hour_bucket("_at"))
    order = ["_at", "_is_event", *(f"_tie{i}" for i in range(len(ties)))]
    found = nearest(merged, "_key", "_hour", order, "_version", "version").where("_is_event = 1").select("_event.*", "version")
    return found.union(events.where(~known).select("*", F.lit(None).cast(kind).alias("version")))


def outlasting(versions: DataFrame, key: str, start: str, end: str, ties: list[str]) -> DataFrame:
    """Versions that are still valid when the next one of their key starts."""
    rows = nearest(versions.withColumn("_hour", hour_bucket(start)), key, "_hour", [start, *ties], start, "_next", following=True)
    return rows.where(F.col("_next").isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col("_next")))).select(*versions.columns)


def versions_at(events: DataFrame, versions: DataFrame, key: str, time: str, start: str, end: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """``events`` with ``version``: the version of their key that was valid then, as a struct; NULL if there was none.

    A version is valid from ``start`` on until before ``end`` (NULL: open).  Of several the last by ``start`` and
    ``ties`` counts, NULLs being least.  Every event row comes back once.

    The version started last is the answer unless it has ended by then.  What may still be valid in that
    case are versions that outlasted the start of their successor, so those events are looked up again among
    these.  A clean history has none; otherwise there are as many turns as versions lie inside each other.
    """
    spark, ties = events.sparkSession, list(ties)
    versions = versions.where(F.col(key).isNotNull() & F.col(start).isNotNull())
    done = None
    while True:
        found = _last_started(events, versions, key, time, start, ties)
        version = F.col("version")
        ended: Column = F.coalesce(version[end] <= F.col(time), F.lit(False))
        versions = materialize(outlasting(versions, key, start, end, ties), spark, "outlasting-versions")
        last = versions.isEmpty()
        if last:
            found = found.withColumn("version", F.when(~ended, version))
        else:
            found = materialize(found, spark, "events-with-versions")
            events = found.where(ended).drop("version")
            found = found.where(~ended)
        done = found if done is None else done.union(found)
        if last:
            return done
