"""Erasure of deleted customers' personal data from everything stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.plans import erasure, gold, staging
from tidemark.session import configure
from tidemark.sources.layers import materialize
from tidemark.sources.table_sets import publish_together, read_published
from tidemark.sources.tables import read_table

#: The set of tables that hold customers' personal data; readers find them by ``table_sets.read_published``.
CUSTOMER_TABLES = "customer-data"


def customer_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Landed customer records after erasure.

    Rewrites the stored records, the customer history, and the silver and gold tables that copy their columns.  All take
    effect together, so no reader finds a name in one table that is gone from another; after a failure a rerun starts afresh.
    """
    configure(spark, root)
    landing = read_table(spark, root, "landing_records")
    erased = materialize(erasure.erased_customers(landing), spark, "erased-customers")
    records = materialize(erasure.erase_landed(landing, erased), spark, "erased-records")
    history = materialize(erasure.erase_history(read_table(spark, root, "customer_history"), erased), spark, "erased-history")
    publish_together(spark, CUSTOMER_TABLES, {
        "landing_records": records,
        "stg_customers": staging.stg_customers(records),
        "customer_history": history,
        "dim_customers": gold.dim_customers(history),
    })
    return read_published(spark, CUSTOMER_TABLES, "landing_records", schemas.LANDING_RECORDS).select(
        "source_file", "kafka_topic", "kafka_partition", "kafka_offset", "kafka_key", "payload")
