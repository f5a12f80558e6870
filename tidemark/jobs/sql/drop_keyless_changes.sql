-- Landed changes kept and dropped for lacking a business key, per table (DuckDB).
WITH p AS (
  SELECT regexp_extract(kafka_topic, '[^.]*$') AS t, CASE WHEN json_valid(payload) THEN payload END AS j
  FROM landing_records WHERE kafka_topic LIKE '%.customers' OR kafka_topic LIKE '%.accounts' OR kafka_topic LIKE '%.transactions'
), k AS (
  SELECT t AS table_name, CASE t
    WHEN 'customers' THEN CAST(TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.customer_id') AS DECIMAL(38,0)) AS BIGINT) AS VARCHAR)
    WHEN 'accounts' THEN CAST(TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.account_id') AS DECIMAL(38,0)) AS BIGINT) AS VARCHAR)
    ELSE json_extract_string(j, '$.after.transaction_id') END AS key FROM p
), tables AS (SELECT * FROM (VALUES ('customers'), ('accounts'), ('transactions')) v(table_name))
SELECT tables.table_name, count(k.key) AS kept, count(k.table_name) - count(k.key) AS dropped
FROM tables LEFT JOIN k ON tables.table_name = k.table_name GROUP BY tables.table_name
