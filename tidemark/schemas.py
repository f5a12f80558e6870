"""Declared schemas of every table the engine reads or writes.

Tables are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BinaryType, BooleanType, DataType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(), "double": DoubleType(),
    "binary": BinaryType(), "boolean": BooleanType(), "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _type(name: str) -> DataType:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    return DecimalType(int(m.group(1)), int(m.group(2))) if m else _TYPES[name]


def _schema(columns: str) -> StructType:
    """A schema from ``"name type, name type, ..."`` text; works without a session."""
    pairs = re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", columns)
    return StructType([StructField(n, _type(t), True) for n, t in pairs])


# Source tables of the banking system, as extracted at a point in time.
BANK_CUSTOMERS = _schema(
    "customer_id bigint, first_name string, last_name string, email string, phone string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)
BANK_ACCOUNTS = _schema(
    "account_id bigint, customer_id bigint, account_type string, balance decimal(15,2), "
    "currency string, account_status string, created_at timestamp_ntz, updated_at timestamp_ntz"
)
BANK_TRANSACTIONS = _schema(
    "transaction_id string, account_id bigint, transaction_type string, amount decimal(15,2), "
    "related_account_id bigint, transaction_status string, transaction_date timestamp_ntz"
)

# Change records in the broker's record layout.
CHANGE_MESSAGES = _schema(
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp_ntz, timestampType int"
)

# Rows of the landing Parquet files, with the file each row came from.
LANDING_RECORDS = _schema(
    "source_file string, year int, month int, day int, hour int, ingestion_timestamp string, "
    "kafka_topic string, kafka_partition int, kafka_offset bigint, kafka_key string, "
    "kafka_timestamp string, payload string"
)
# Columns stored inside one landing file; the time partitions live in its path.
LANDING_FILE = _schema(
    "ingestion_timestamp string, kafka_topic string, kafka_partition int, kafka_offset bigint, "
    "kafka_key string, kafka_timestamp string, payload string"
)
LANDING_FILES = _schema(
    "source_path string, table_name string, size_bytes bigint, modified_at timestamp_ntz, "
    "footer_rows bigint"
)
INGESTION_AUDIT = _schema(
    "table_name string, file_name string, source_path string, rows_loaded bigint, status string, "
    "error_message string, started_at timestamp_ntz, completed_at timestamp_ntz, "
    "duration_seconds double"
)

# Thirteen change-metadata columns carried by every silver row; ``{txid}`` names the
# source transaction id column.
_META = (
    "cdc_operation string, snapshot_flag string, source_lsn bigint, {txid} bigint, "
    "source_table string, source_schema string, kafka_topic string, kafka_partition int, "
    "kafka_offset bigint, kafka_key string, kafka_timestamp timestamp_ntz, "
    "ingestion_timestamp timestamp_ntz, source_file string"
)

STG_CUSTOMERS = _schema(
    "customer_id bigint, first_name string, last_name string, email string, phone string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, " + _META.format(txid="transaction_id")
)
STG_ACCOUNTS = _schema(
    "account_id bigint, customer_id bigint, account_type string, account_status string, "
    "currency string, balance decimal(18,2), created_at timestamp_ntz, updated_at timestamp_ntz, "
    + _META.format(txid="transaction_id")
)
STG_TRANSACTIONS = _schema(
    "transaction_id string, account_id bigint, transaction_type string, amount decimal(18,2), "
    "related_account_id bigint, transaction_status string, transaction_date timestamp_ntz, "
    + _META.format(txid="source_transaction_id")
)

# Type 2 history: the silver columns plus the validity range [dbt_valid_from, dbt_valid_to).
_VALIDITY = _schema("dbt_valid_from timestamp_ntz, dbt_valid_to timestamp_ntz")
CUSTOMER_HISTORY = StructType(STG_CUSTOMERS.fields + _VALIDITY.fields)
ACCOUNT_HISTORY = StructType(STG_ACCOUNTS.fields + _VALIDITY.fields)

TRANSACTION_FACTS = _schema(
    "transaction_sk string, account_sk string, transaction_id string, account_id bigint, "
    "customer_id bigint, transaction_type string, transaction_status string, "
    "amount decimal(12,2), related_account_id bigint, transaction_date timestamp_ntz, "
    "account_type string, currency string, ingestion_timestamp timestamp_ntz, "
    "gold_load_timestamp timestamp_ntz"
)

# Input tables by file name, for ``sources.tables.read_table``.
TABLES: dict[str, StructType] = {
    "bank_customers": BANK_CUSTOMERS,
    "bank_accounts": BANK_ACCOUNTS,
    "bank_transactions": BANK_TRANSACTIONS,
    "change_messages": CHANGE_MESSAGES,
    "landing_records": LANDING_RECORDS,
    "next_landing_records": LANDING_RECORDS,
    "landing_files": LANDING_FILES,
    "ingestion_audit": INGESTION_AUDIT,
    "customer_history": CUSTOMER_HISTORY,
    "account_history": ACCOUNT_HISTORY,
    "transaction_facts": TRANSACTION_FACTS,
}
