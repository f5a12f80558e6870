-- Values outside the accepted lists of the declared categorical columns (DuckDB).
WITH stg_customers_p AS (
  SELECT CASE WHEN json_valid(payload) THEN payload END AS j, *
  FROM landing_records WHERE kafka_topic LIKE '%.customers'
), stg_customers_t AS (
  SELECT
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.customer_id') AS DECIMAL(38,0)) AS BIGINT) AS customer_id,
    json_extract_string(j, '$.after.first_name') AS first_name,
    json_extract_string(j, '$.after.last_name') AS last_name,
    json_extract_string(j, '$.after.email') AS email,
    json_extract_string(j, '$.after.phone') AS phone,
    TRY_CAST(json_extract_string(j, '$.after.created_at') AS TIMESTAMP) AS created_at,
    TRY_CAST(json_extract_string(j, '$.after.updated_at') AS TIMESTAMP) AS updated_at,
    json_extract_string(j, '$.op') AS cdc_operation,
    json_extract_string(j, '$.source.snapshot') AS snapshot_flag,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.source.lsn') AS DECIMAL(38,0)) AS BIGINT) AS source_lsn,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.source.txId') AS DECIMAL(38,0)) AS BIGINT) AS transaction_id,
    json_extract_string(j, '$.source.table') AS source_table,
    json_extract_string(j, '$.source.schema') AS source_schema,
    kafka_topic, kafka_partition, kafka_offset, kafka_key,
    TRY_CAST(kafka_timestamp AS TIMESTAMP) AS kafka_timestamp,
    TRY_CAST(ingestion_timestamp AS TIMESTAMP) AS ingestion_timestamp,
    source_file
  FROM stg_customers_p
),
stg_customers AS (
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS FIRST,
    source_lsn DESC NULLS FIRST, kafka_partition DESC NULLS FIRST, kafka_offset DESC NULLS FIRST,
    ingestion_timestamp DESC NULLS FIRST) AS rn
  FROM stg_customers_t WHERE customer_id IS NOT NULL
) WHERE rn = 1
),
stg_accounts_p AS (
  SELECT CASE WHEN json_valid(payload) THEN payload END AS j, *
  FROM landing_records WHERE kafka_topic LIKE '%.accounts'
), stg_accounts_t AS (
  SELECT
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.account_id') AS DECIMAL(38,0)) AS BIGINT) AS account_id,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.customer_id') AS DECIMAL(38,0)) AS BIGINT) AS customer_id,
    json_extract_string(j, '$.after.account_type') AS account_type,
    json_extract_string(j, '$.after.account_status') AS account_status,
    json_extract_string(j, '$.after.currency') AS currency,
    TRY_CAST(json_extract_string(j, '$.after.balance') AS DECIMAL(18,2)) AS balance,
    TRY_CAST(json_extract_string(j, '$.after.created_at') AS TIMESTAMP) AS created_at,
    TRY_CAST(json_extract_string(j, '$.after.updated_at') AS TIMESTAMP) AS updated_at,
    json_extract_string(j, '$.op') AS cdc_operation,
    json_extract_string(j, '$.source.snapshot') AS snapshot_flag,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.source.lsn') AS DECIMAL(38,0)) AS BIGINT) AS source_lsn,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.source.txId') AS DECIMAL(38,0)) AS BIGINT) AS transaction_id,
    json_extract_string(j, '$.source.table') AS source_table,
    json_extract_string(j, '$.source.schema') AS source_schema,
    kafka_topic, kafka_partition, kafka_offset, kafka_key,
    TRY_CAST(kafka_timestamp AS TIMESTAMP) AS kafka_timestamp,
    TRY_CAST(ingestion_timestamp AS TIMESTAMP) AS ingestion_timestamp,
    source_file
  FROM stg_accounts_p
),
stg_accounts AS (
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS FIRST,
    source_lsn DESC NULLS FIRST, kafka_partition DESC NULLS FIRST, kafka_offset DESC NULLS FIRST,
    ingestion_timestamp DESC NULLS FIRST) AS rn
  FROM stg_accounts_t WHERE account_id IS NOT NULL
) WHERE rn = 1
),
stg_transactions_p AS (
  SELECT CASE WHEN json_valid(payload) THEN payload END AS j, *
  FROM landing_records WHERE kafka_topic LIKE '%.transactions'
), stg_transactions_t AS (
  SELECT
    json_extract_string(j, '$.after.transaction_id') AS transaction_id,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.account_id') AS DECIMAL(38,0)) AS BIGINT) AS account_id,
    json_extract_string(j, '$.after.transaction_type') AS transaction_type,
    TRY_CAST(json_extract_string(j, '$.after.amount') AS DECIMAL(18,2)) AS amount,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.related_account_id') AS DECIMAL(38,0)) AS BIGINT) AS related_account_id,
    json_extract_string(j, '$.after.transaction_status') AS transaction_status,
    TRY_CAST(json_extract_string(j, '$.after.transaction_date') AS TIMESTAMP) AS transaction_date,
    json_extract_string(j, '$.op') AS cdc_operation,
    json_extract_string(j, '$.source.snapshot') AS snapshot_flag,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.source.lsn') AS DECIMAL(38,0)) AS BIGINT) AS source_lsn,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.source.txId') AS DECIMAL(38,0)) AS BIGINT) AS source_transaction_id,
    json_extract_string(j, '$.source.table') AS source_table,
    json_extract_string(j, '$.source.schema') AS source_schema,
    kafka_topic, kafka_partition, kafka_offset, kafka_key,
    TRY_CAST(kafka_timestamp AS TIMESTAMP) AS kafka_timestamp,
    TRY_CAST(ingestion_timestamp AS TIMESTAMP) AS ingestion_timestamp,
    source_file
  FROM stg_transactions_p
),
stg_transactions AS (
SELECT * FROM stg_transactions_t WHERE transaction_id IS NOT NULL
),
dim_customers AS (SELECT md5(coalesce(CAST(customer_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(strftime(dbt_valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_dbt_utils_surrogate_key_null_')) AS customer_sk, *, dbt_valid_to IS NULL AS is_current FROM customer_history),
dim_accounts AS (SELECT md5(coalesce(CAST(account_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(strftime(dbt_valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_dbt_utils_surrogate_key_null_')) AS account_sk, *, dbt_valid_to IS NULL AS is_current FROM account_history),
fact_transactions AS (SELECT * FROM transaction_facts),
hourly AS (
  SELECT account_id, date_trunc('hour', transaction_date) AS h, count(*) AS n FROM transaction_facts
  WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
),
fraud_monitoring AS (
  SELECT f.transaction_id,
    CASE WHEN f.amount >= 10000 THEN 'HIGH_VALUE' WHEN hourly.n >= 10 THEN 'HIGH_FREQUENCY' ELSE 'NORMAL' END AS fraud_flag
  FROM transaction_facts f LEFT JOIN hourly ON f.account_id = hourly.account_id AND date_trunc('hour', f.transaction_date) = hourly.h
),
account_summary AS (
  SELECT a.account_id, a.customer_id, a.balance FROM dim_accounts a WHERE a.is_current
),
customer_summary AS (
  SELECT c.customer_id, coalesce(h.n, 0) AS total_accounts, coalesce(h.bal, 0) AS current_total_balance,
    coalesce(t.n, 0) AS total_transactions
  FROM dim_customers c
  LEFT JOIN (SELECT customer_id, count(account_id) AS n, sum(balance) AS bal FROM dim_accounts WHERE is_current GROUP BY customer_id) h
    ON c.customer_id = h.customer_id
  LEFT JOIN (SELECT customer_id, count(transaction_id) AS n FROM transaction_facts WHERE customer_id IS NOT NULL GROUP BY customer_id) t
    ON c.customer_id = t.customer_id
  WHERE c.is_current
)
SELECT 'stg_accounts' AS table_name, 'account_type' AS column_name, CAST(account_type AS VARCHAR) AS value, count(*) AS occurrences FROM stg_accounts WHERE account_type IS NOT NULL AND account_type NOT IN ('Checking', 'Savings') GROUP BY account_type
UNION ALL
SELECT 'stg_accounts' AS table_name, 'account_status' AS column_name, CAST(account_status AS VARCHAR) AS value, count(*) AS occurrences FROM stg_accounts WHERE account_status IS NOT NULL AND account_status NOT IN ('Active', 'Closed') GROUP BY account_status
UNION ALL
SELECT 'stg_transactions' AS table_name, 'transaction_status' AS column_name, CAST(transaction_status AS VARCHAR) AS value, count(*) AS occurrences FROM stg_transactions WHERE transaction_status IS NOT NULL AND transaction_status NOT IN ('COMPLETED', 'FAILED', 'PENDING') GROUP BY transaction_status
UNION ALL
SELECT 'stg_transactions' AS table_name, 'transaction_type' AS column_name, CAST(transaction_type AS VARCHAR) AS value, count(*) AS occurrences FROM stg_transactions WHERE transaction_type IS NOT NULL AND transaction_type NOT IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER') GROUP BY transaction_type
UNION ALL
SELECT 'dim_accounts' AS table_name, 'account_type' AS column_name, CAST(account_type AS VARCHAR) AS value, count(*) AS occurrences FROM dim_accounts WHERE account_type IS NOT NULL AND account_type NOT IN ('Checking', 'Savings') GROUP BY account_type
UNION ALL
SELECT 'dim_accounts' AS table_name, 'account_status' AS column_name, CAST(account_status AS VARCHAR) AS value, count(*) AS occurrences FROM dim_accounts WHERE account_status IS NOT NULL AND account_status NOT IN ('Active', 'Closed', 'Frozen') GROUP BY account_status
UNION ALL
SELECT 'fact_transactions' AS table_name, 'transaction_type' AS column_name, CAST(transaction_type AS VARCHAR) AS value, count(*) AS occurrences FROM fact_transactions WHERE transaction_type IS NOT NULL AND transaction_type NOT IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER') GROUP BY transaction_type
UNION ALL
SELECT 'fact_transactions' AS table_name, 'transaction_status' AS column_name, CAST(transaction_status AS VARCHAR) AS value, count(*) AS occurrences FROM fact_transactions WHERE transaction_status IS NOT NULL AND transaction_status NOT IN ('COMPLETED', 'FAILED', 'PENDING') GROUP BY transaction_status
UNION ALL
SELECT 'fraud_monitoring' AS table_name, 'fraud_flag' AS column_name, CAST(fraud_flag AS VARCHAR) AS value, count(*) AS occurrences FROM fraud_monitoring WHERE fraud_flag IS NOT NULL AND fraud_flag NOT IN ('NORMAL', 'HIGH_VALUE', 'HIGH_FREQUENCY') GROUP BY fraud_flag
UNION ALL
SELECT 'dim_customers', 'is_current', CAST(is_current AS VARCHAR), count(*) FROM dim_customers WHERE is_current IS NOT NULL AND is_current NOT IN (true, false) GROUP BY is_current
