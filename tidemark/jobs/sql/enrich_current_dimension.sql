-- Latest staged transactions joined to the current account version (DuckDB).
SELECT transaction_id, account_id, account_sk, customer_id, account_type, currency FROM (
WITH p AS (
  SELECT CASE WHEN json_valid(payload) THEN payload END AS j, *
  FROM landing_records WHERE kafka_topic LIKE '%.transactions'
), t AS (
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
  FROM p
),
stg AS (SELECT * FROM t WHERE transaction_id IS NOT NULL),
s AS (SELECT * FROM stg WHERE cdc_operation IS DISTINCT FROM 'd'),
latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY source_lsn DESC NULLS FIRST, kafka_partition DESC NULLS FIRST, kafka_offset DESC NULLS FIRST, ingestion_timestamp DESC NULLS FIRST) AS rn FROM s)
  WHERE rn = 1
), dim AS (
  SELECT md5(coalesce(CAST(account_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(strftime(dbt_valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_dbt_utils_surrogate_key_null_')) AS account_sk, * FROM account_history WHERE dbt_valid_to IS NULL
), cur AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY account_id
    ORDER BY dbt_valid_from DESC NULLS LAST) AS rn FROM dim) WHERE rn = 1
)
SELECT md5(coalesce(l.transaction_id, '_dbt_utils_surrogate_key_null_')) AS transaction_sk, cur.account_sk,
  l.transaction_id, l.account_id, cur.customer_id, l.transaction_type, l.transaction_status,
  CAST(l.amount AS DECIMAL(12,2)) AS amount, l.related_account_id, l.transaction_date, cur.account_type,
  cur.currency, l.ingestion_timestamp, TIMESTAMP '2025-04-02 00:00:00' AS gold_load_timestamp
FROM latest l LEFT JOIN cur ON l.account_id = cur.account_id
)
