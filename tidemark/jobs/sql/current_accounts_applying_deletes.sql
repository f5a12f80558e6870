-- Latest account rows with source deletes taking effect (DuckDB).
WITH p AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j,
    CASE WHEN json_valid(kafka_key) THEN kafka_key END AS kj
  FROM landing_records WHERE kafka_topic LIKE '%.accounts'
), t AS (
  SELECT
    coalesce(TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.account_id') AS DECIMAL(38,0)) AS BIGINT),
             TRY_CAST(TRY_CAST(json_extract_string(j, '$.before.account_id') AS DECIMAL(38,0)) AS BIGINT),
             TRY_CAST(TRY_CAST(json_extract_string(kj, '$.account_id') AS DECIMAL(38,0)) AS BIGINT)) AS account_id,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.customer_id') AS DECIMAL(38,0)) AS BIGINT) AS customer_id,
    json_extract_string(j, '$.after.account_type') AS account_type,
    json_extract_string(j, '$.after.account_status') AS account_status,
    json_extract_string(j, '$.after.currency') AS currency,
    TRY_CAST(json_extract_string(j, '$.after.balance') AS DECIMAL(18,2)) AS balance,
    TRY_CAST(json_extract_string(j, '$.after.created_at') AS TIMESTAMP) AS created_at,
    TRY_CAST(json_extract_string(j, '$.after.updated_at') AS TIMESTAMP) AS updated_at,
    json_extract_string(j, '$.op') AS op,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.source.lsn') AS DECIMAL(38,0)) AS BIGINT) AS lsn,
    kafka_partition, kafka_offset, TRY_CAST(ingestion_timestamp AS TIMESTAMP) AS ing
  FROM p
), r AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY lsn DESC NULLS FIRST, updated_at DESC NULLS FIRST,
    kafka_partition DESC NULLS FIRST, kafka_offset DESC NULLS FIRST, ing DESC NULLS FIRST) AS rn
  FROM t WHERE account_id IS NOT NULL
)
SELECT account_id, customer_id, account_type, account_status, currency, balance, created_at, updated_at
FROM r WHERE rn = 1 AND op IS DISTINCT FROM 'd'
