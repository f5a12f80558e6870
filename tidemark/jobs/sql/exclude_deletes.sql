-- Staged transaction changes that are not deletes (DuckDB).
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
stg AS (SELECT * FROM t WHERE transaction_id IS NOT NULL)
SELECT * FROM stg WHERE cdc_operation IS DISTINCT FROM 'd'
