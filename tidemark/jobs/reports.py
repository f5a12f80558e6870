"""Runnable jobs for reports, history analysis and the data-quality suite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import gold, quality, reports, staging
from tidemark.session import configure
from tidemark.sources.layers import replace_table
from tidemark.sources.tables import read_table


def _fact(spark, root):
    configure(spark, root)
    return read_table(spark, root, "transaction_facts")


def _dim_acc(spark, root):
    return gold.dim_accounts(read_table(spark, root, "account_history"))


def _dim_cust(spark, root):
    return gold.dim_customers(read_table(spark, root, "customer_history"))


# Fact and mart reports ------------------------------------------------------

def account_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and amount per account per clock hour."""
    return reports.account_hourly_activity(_fact(spark, root))


def fraud_alerts_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Per account, counts of transactions each fraud rule flags and when they happened."""
    return reports.fraud_alerts_by_account(_fact(spark, root))


def daily_transaction_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily transaction count, amount and accounts by type, status and currency."""
    return reports.daily_transaction_volume(_fact(spark, root))


def active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly active customers, one row per day."""
    return reports.active_customers(_fact(spark, root))


def top_accounts_by_volume(spark: SparkSession, root: str) -> DataFrame:
    """The hundred accounts with the largest gross transaction amount."""
    return reports.top_accounts_by_volume(_fact(spark, root), 100)


def customer_risk_overview(spark: SparkSession, root: str) -> DataFrame:
    """Current customers' holdings and activity with their fraud-flagged transaction counts."""
    fact = _fact(spark, root)
    return reports.customer_risk_overview(_dim_cust(spark, root), _dim_acc(spark, root), fact)


def dormant_accounts(spark: SparkSession, root: str, as_of: str = "2025-03-15 07:00:00",
                     window_days: int = 7) -> DataFrame:
    """Current Active accounts with no transaction in the window before ``as_of``."""
    fact = _fact(spark, root)
    return reports.dormant_accounts(_dim_acc(spark, root), fact, as_of, window_days)


# History analysis -----------------------------------------------------------

def history_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the customer and account histories that break type 2 laws."""
    configure(spark, root)
    c = reports.history_integrity(read_table(spark, root, "customer_history"), "customer_id", "customers")
    a = reports.history_integrity(read_table(spark, root, "account_history"), "account_id", "accounts")
    return c.unionByName(a)


def point_in_time_accounts(spark: SparkSession, root: str, as_of: str = "2025-03-10 12:00:00") -> DataFrame:
    """Account versions valid at ``as_of``."""
    configure(spark, root)
    return reports.point_in_time(read_table(spark, root, "account_history"), as_of, [
        "account_id", "customer_id", "account_type", "account_status", "currency", "balance", "dbt_valid_from"])


def account_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status changes between consecutive versions of each account."""
    configure(spark, root)
    return reports.account_status_transitions(read_table(spark, root, "account_history"))


def daily_account_balances(spark: SparkSession, root: str, first_day: str = "2025-03-01",
                           last_day: str = "2025-03-14") -> DataFrame:
    """End-of-day balance and status of every account for each day of the range."""
    configure(spark, root)
    return reports.daily_account_balances(read_table(spark, root, "account_history"), first_day, last_day)


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Uncovered time between consecutive versions in the customer and account histories."""
    configure(spark, root)
    c = reports.history_gaps(read_table(spark, root, "customer_history"), "customer_id", "customers")
    a = reports.history_gaps(read_table(spark, root, "account_history"), "account_id", "accounts")
    return c.unionByName(a)


def transactions_with_account_at_time(spark: SparkSession, root: str) -> DataFrame:
    """Each fact transaction with its account's owner, status and balance as they were when it happened."""
    return reports.transactions_with_account_at_time(_fact(spark, root), read_table(spark, root, "account_history"))


# Data quality ---------------------------------------------------------------

def _model_tables(spark: SparkSession, root: str) -> quality.ModelTables:
    """Silver tables written once to the warehouse and read back, with gold over the given tables."""
    configure(spark, root)
    landing = read_table(spark, root, "landing_records")
    stg_c = replace_table(staging.stg_customers(landing), spark, "silver", "stg_customers")
    stg_a = replace_table(staging.stg_accounts(landing), spark, "silver", "stg_accounts")
    stg_t = replace_table(staging.stg_transactions(landing), spark, "silver", "stg_transactions")
    return quality.model_tables(stg_c, stg_a, stg_t, _dim_cust(spark, root), _dim_acc(spark, root),
                                _fact(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values in the ten columns declared unique."""
    return quality.unique_violations(_model_tables(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the 27 columns declared required."""
    return quality.not_null_counts(_model_tables(spark, root))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Child values without a parent for the five declared references."""
    return quality.relationship_violations(_model_tables(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the accepted lists of the ten declared categorical columns."""
    return quality.accepted_value_violations(_model_tables(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All 56 checks, one row each with failures and pass/fail."""
    return quality.quality_report(_model_tables(spark, root))


def duplicate_current_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers with more than one current version in the customer dimension."""
    configure(spark, root)
    return quality.duplicate_current_customers(_dim_cust(spark, root))


def no_negative_account_balance(spark: SparkSession, root: str) -> DataFrame:
    """Account versions whose balance is below zero."""
    configure(spark, root)
    return quality.no_negative_account_balance(_dim_acc(spark, root))


def positive_transaction_amount(spark: SparkSession, root: str) -> DataFrame:
    """Fact transactions whose amount is zero or negative."""
    return quality.positive_transaction_amount(_fact(spark, root))


def orphan_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account versions whose customer appears in no customer version."""
    configure(spark, root)
    return quality.orphan_accounts(_dim_acc(spark, root), _dim_cust(spark, root))
