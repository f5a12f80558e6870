"""Runnable jobs that monitor the change feed, from broker records to landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import change_history, feed, staging
from tidemark.session import configure
from tidemark.sources.layers import replace_table
from tidemark.sources.tables import read_table


def _landing(spark, root):
    configure(spark, root)
    return read_table(spark, root, "landing_records")


def _messages(spark, root):
    configure(spark, root)
    return read_table(spark, root, "change_messages")


def keyless_change_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed records without a business key, with the reason; replaces the quarantine table."""
    out = feed.keyless_change_quarantine(_landing(spark, root))
    return replace_table(out, spark, "quarantine", "keyless_changes")


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Broker records landed more than once."""
    return feed.redelivery_report(_landing(spark, root))


def change_volume_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Landed change volume per table and flush hour, by operation."""
    return feed.change_volume_hourly(_landing(spark, root))


def ingestion_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate landing-lag percentiles per table and day."""
    return feed.ingestion_lag_quantiles(_landing(spark, root))


def current_accounts_applying_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Current account rows with source deletes taking effect."""
    return feed.current_accounts_applying_deletes(_landing(spark, root))


def current_customers_applying_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Current customer rows with source deletes taking effect."""
    return feed.current_customers_applying_deletes(_landing(spark, root))


def account_history_from_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every version an account ever had, from the change log, with deletes closing it."""
    return change_history.account_history_from_changes(feed.decode_change_records(_messages(spark, root)))


def unexplained_balance_changes(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose balance moved by another amount than their completed transactions explain."""
    return feed.unexplained_balance_changes(feed.decode_change_records(_messages(spark, root)))


def transaction_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose status changed after creation."""
    return feed.transaction_status_changes(staging.stg_transactions(_landing(spark, root)))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Row-image fields that the declared source schemas do not have."""
    return feed.schema_drift_report(_landing(spark, root))


def deleted_entities_report(spark: SparkSession, root: str) -> DataFrame:
    """Deleted customers and accounts that the current-state tables still show."""
    return feed.deleted_entities_report(_landing(spark, root))


def stale_pending_transactions(spark: SparkSession, root: str, as_of: str = "2025-03-15 07:00:00",
                               max_age_hours: float = 24) -> DataFrame:
    """Transactions still pending long after their date."""
    stg = staging.stg_transactions(_landing(spark, root))
    return feed.stale_pending_transactions(stg, as_of, max_age_hours)


def late_arriving_transactions(spark: SparkSession, root: str, max_delay_seconds: float = 3600) -> DataFrame:
    """Transaction records that reached the broker long after their date."""
    return feed.late_arriving_transactions(_messages(spark, root), max_delay_seconds)


def unlanded_messages(spark: SparkSession, root: str) -> DataFrame:
    """Broker records that should be landed but are not."""
    return feed.unlanded_messages(_messages(spark, root), _landing(spark, root))


def consumer_offset_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far landing trails the broker per topic partition."""
    return feed.consumer_offset_lag(_messages(spark, root), _landing(spark, root))


def account_state_as_of(spark: SparkSession, root: str, as_of: str = "2025-03-20 00:00:00") -> DataFrame:
    """Each account's latest state among records received by ``as_of``."""
    return feed.account_state_as_of(_messages(spark, root), as_of)


def balance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Latest fed account balances compared with the source extract."""
    return feed.balance_reconciliation(_messages(spark, root), read_table(spark, root, "bank_accounts"))


def heavy_hitter_keys(spark: SparkSession, root: str) -> DataFrame:
    """Record keys carrying at least 1% of all change records."""
    return feed.heavy_hitter_keys(_messages(spark, root))


def fact_stale_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Fact transactions whose status lags the latest landed status."""
    stg = staging.stg_transactions(_landing(spark, root))
    return feed.fact_stale_statuses(read_table(spark, root, "transaction_facts"), stg)
