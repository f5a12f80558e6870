-- Transactions whose fraud flag changes when the next day's landing records are merged into the fact (DuckDB).
WITH landed AS (
  SELECT * FROM landing_records UNION ALL BY NAME SELECT * FROM next_landing_records
), p AS (
  SELECT CASE WHEN json_valid(payload) THEN payload END AS j, *
  FROM landed WHERE kafka_topic LIKE '%.transactions'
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
mark AS (SELECT coalesce(max(ingestion_timestamp), TIMESTAMP '1900-01-01') AS m FROM transaction_facts),
delta AS (
  SELECT s.* FROM s, mark WHERE s.ingestion_timestamp > mark.m
  UNION ALL
  SELECT s.* FROM s, mark WHERE (s.ingestion_timestamp IS NULL OR s.ingestion_timestamp <= mark.m)
    AND s.transaction_id NOT IN (SELECT transaction_id FROM transaction_facts)
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY source_lsn DESC NULLS FIRST, kafka_partition DESC NULLS FIRST, kafka_offset DESC NULLS FIRST, ingestion_timestamp DESC NULLS FIRST) AS rn FROM delta)
  WHERE rn = 1
), dim AS (
  SELECT md5(coalesce(CAST(account_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(strftime(dbt_valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_dbt_utils_surrogate_key_null_')) AS account_sk, * FROM account_history WHERE dbt_valid_to IS NULL
), cur AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY account_id
    ORDER BY dbt_valid_from DESC NULLS LAST) AS rn FROM dim) WHERE rn = 1
),
new_rows AS (
SELECT md5(coalesce(l.transaction_id, '_dbt_utils_surrogate_key_null_')) AS transaction_sk, cur.account_sk,
  l.transaction_id, l.account_id, cur.customer_id, l.transaction_type, l.transaction_status,
  CAST(l.amount AS DECIMAL(12,2)) AS amount, l.related_account_id, l.transaction_date, cur.account_type,
  cur.currency, l.ingestion_timestamp, TIMESTAMP '2025-04-02 00:00:00' AS gold_load_timestamp
FROM latest l LEFT JOIN cur ON l.account_id = cur.account_id
), g AS (
SELECT * FROM transaction_facts WHERE transaction_id NOT IN (SELECT transaction_id FROM new_rows)
UNION ALL
SELECT * FROM new_rows
), f_hours AS (
  SELECT account_id, date_trunc('hour', transaction_date) AS h, count(*) AS n FROM transaction_facts WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
), g_hours AS (
  SELECT account_id, date_trunc('hour', transaction_date) AS h, count(*) AS n FROM g WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
), flagged AS (
  SELECT g.transaction_id, g.account_id, g.transaction_date, g.amount, f_hours.n AS previous_transactions_per_hour, g_hours.n AS transactions_per_hour,
    CASE WHEN g.amount >= 10000 THEN 'HIGH_VALUE' WHEN f_hours.n >= 10 THEN 'HIGH_FREQUENCY' ELSE 'NORMAL' END AS previous_flag,
    CASE WHEN g.amount >= 10000 THEN 'HIGH_VALUE' WHEN g_hours.n >= 10 THEN 'HIGH_FREQUENCY' ELSE 'NORMAL' END AS fraud_flag
  FROM g JOIN g_hours ON g.account_id = g_hours.account_id AND date_trunc('hour', g.transaction_date) = g_hours.h
    LEFT JOIN f_hours ON g_hours.account_id = f_hours.account_id AND g_hours.h = f_hours.h
)
SELECT * FROM flagged x WHERE transactions_per_hour > coalesce(previous_transactions_per_hour, 0) AND previous_flag <> fraud_flag
  AND EXISTS (SELECT 1 FROM transaction_facts f WHERE f.transaction_id = x.transaction_id AND f.account_id = x.account_id
    AND date_trunc('hour', f.transaction_date) = date_trunc('hour', x.transaction_date))
