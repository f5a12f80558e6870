-- Latest customer rows with source deletes taking effect (DuckDB).
WITH p AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j,
    CASE WHEN json_valid(kafka_key) THEN kafka_key END AS kj
  FROM landing_records WHERE kafka_topic LIKE '%.customers' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), t AS (
  SELECT
    coalesce(TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.customer_id') AS DECIMAL(38,0)) AS BIGINT),
             TRY_CAST(TRY_CAST(json_extract_string(j, '$.before.customer_id') AS DECIMAL(38,0)) AS BIGINT),
             TRY_CAST(TRY_CAST(json_extract_string(kj, '$.customer_id') AS DECIMAL(38,0)) AS BIGINT)) AS customer_id,
    json_extract_string(j, '$.after.first_name') AS first_name,
    json_extract_string(j, '$.after.last_name') AS last_name,
    json_extract_string(j, '$.after.email') AS email,
    json_extract_string(j, '$.after.phone') AS phone,
    TRY_CAST(json_extract_string(j, '$.after.created_at') AS TIMESTAMP) AS created_at,
    TRY_CAST(json_extract_string(j, '$.after.updated_at') AS TIMESTAMP) AS updated_at,
    json_extract_string(j, '$.op') AS op,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.source.lsn') AS DECIMAL(38,0)) AS BIGINT) AS lsn,
    kafka_partition, kafka_offset, TRY_CAST(ingestion_timestamp AS TIMESTAMP) AS ing
  FROM p
), r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY lsn DESC NULLS FIRST, updated_at DESC NULLS FIRST,
    kafka_partition DESC NULLS FIRST, kafka_offset DESC NULLS FIRST, ing DESC NULLS FIRST) AS rn
  FROM t WHERE customer_id IS NOT NULL
)
SELECT customer_id, first_name, last_name, email, phone, created_at, updated_at
FROM r WHERE rn = 1 AND op IS DISTINCT FROM 'd'
