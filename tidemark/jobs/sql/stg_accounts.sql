-- Latest typed row per account from landed change records (DuckDB).
WITH p AS (
  SELECT CASE WHEN json_valid(payload) THEN payload END AS j, *
  FROM landing_records WHERE kafka_topic LIKE '%.accounts'
), t AS (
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
  FROM p
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS FIRST,
    source_lsn DESC NULLS FIRST, kafka_partition DESC NULLS FIRST, kafka_offset DESC NULLS FIRST,
    ingestion_timestamp DESC NULLS FIRST) AS rn
  FROM t WHERE account_id IS NOT NULL
) WHERE rn = 1
