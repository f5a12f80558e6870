-- Deleted customers and accounts and whether the current-state tables still show them (DuckDB).
WITH p AS (
  SELECT regexp_extract(kafka_topic, '[^.]*$') AS table_name, payload AS j,
    CASE WHEN json_valid(kafka_key) THEN kafka_key END AS kj
  FROM landing_records WHERE json_valid(payload) AND (kafka_topic LIKE '%.customers' OR kafka_topic LIKE '%.accounts')
), d AS (
  SELECT table_name,
    coalesce(TRY_CAST(TRY_CAST(json_extract_string(j, '$.before.' || CASE WHEN table_name = 'customers' THEN 'customer_id' ELSE 'account_id' END) AS DECIMAL(38,0)) AS BIGINT),
             TRY_CAST(TRY_CAST(json_extract_string(kj, '$.' || CASE WHEN table_name = 'customers' THEN 'customer_id' ELSE 'account_id' END) AS DECIMAL(38,0)) AS BIGINT)) AS entity_id,
    make_timestamp(TRY_CAST(TRY_CAST(json_extract_string(j, '$.source.ts_ms') AS DECIMAL(38,0)) AS BIGINT) * 1000) AS ts
  FROM p WHERE json_extract_string(j, '$.op') = 'd'
), cur AS (
  SELECT DISTINCT table_name,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.' || CASE WHEN table_name = 'customers' THEN 'customer_id' ELSE 'account_id' END) AS DECIMAL(38,0)) AS BIGINT) AS entity_id
  FROM p
)
SELECT d.table_name, d.entity_id, count(*) AS deletes, max(ts) AS deleted_at,
  bool_or(cur.entity_id IS NOT NULL) AS still_current
FROM d LEFT JOIN cur ON d.table_name = cur.table_name AND d.entity_id = cur.entity_id
WHERE d.entity_id IS NOT NULL GROUP BY ALL
