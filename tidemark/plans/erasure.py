"""Erasing the personal data of customers who were deleted at the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import parse_payload
from tidemark.plans import feed, staging

PERSONAL = ("first_name", "last_name", "email", "phone")
_OBJECT = "map<string,variant>"


def erased_customers(landing: DataFrame) -> DataFrame:
    """Customers whose latest record is a delete."""
    return feed.latest_customer_records(landing).where(F.col("operation") == "d").select("customer_id")


def _without_personal_data(variant: Column) -> Column:
    """The record with JSON null for each personal field that its row images have."""
    null = F.parse_json(F.lit("null"))
    image = lambda v: F.transform_values(F.try_variant_get(v, "$", _OBJECT), lambda k, x: F.when(k.isin(*PERSONAL), null).otherwise(F.coalesce(x, null)))
    edited = F.transform_values(F.try_variant_get(variant, "$", _OBJECT), lambda k, x: F.coalesce(
        F.when(k.isin("before", "after"), F.to_variant_object(image(x))), x, null))
    return F.to_json(F.to_variant_object(edited))


def erase_landed(landing: DataFrame, erased: DataFrame) -> DataFrame:
    """Landed customer records, with the personal data of ``erased`` customers gone.

    A payload that cannot be parsed may still name someone: it goes unless its customer is known and not erased.
    All other payloads keep their exact text.
    """
    rows = landing.where(F.col("kafka_topic").endswith(".customers"))
    rows = rows.select("*", staging.evaluated_once(parse_payload("payload")).alias("_v")).withColumn("_customer", feed.customer_of_record())
    gone = erased.select(F.col("customer_id").alias("_customer"), F.lit(True).alias("_gone"))
    joined = rows.join(gone, "_customer", "left")
    is_gone = F.coalesce("_gone", F.lit(False))
    payload = (F.when(F.col("_v").isNull() & (is_gone | F.col("_customer").isNull()), F.lit(None).cast("string"))
               .when(is_gone, F.coalesce(_without_personal_data(F.col("_v")), F.col("payload"))).otherwise(F.col("payload")))
    return joined.withColumn("payload", payload).select(*landing.columns)


def erase_history(history: DataFrame, erased: DataFrame) -> DataFrame:
    """Customer history with the personal columns of erased customers NULL in all their versions."""
    joined = history.join(erased.select("customer_id", F.lit(True).alias("_gone")), "customer_id", "left")
    kept = lambda c: F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c)
    return joined.select(*[kept(c) for c in history.columns])
