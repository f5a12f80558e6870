-- Every landed customer change, row image typed (DuckDB).
WITH p AS (SELECT CASE WHEN json_valid(payload) THEN payload END AS j FROM landing_records WHERE kafka_topic LIKE '%.customers')
SELECT TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.customer_id') AS DECIMAL(38,0)) AS BIGINT) AS customer_id, json_extract_string(j, '$.after.first_name') AS first_name, json_extract_string(j, '$.after.last_name') AS last_name, json_extract_string(j, '$.after.email') AS email, json_extract_string(j, '$.after.phone') AS phone, TRY_CAST(json_extract_string(j, '$.after.created_at') AS TIMESTAMP) AS created_at, TRY_CAST(json_extract_string(j, '$.after.updated_at') AS TIMESTAMP) AS updated_at FROM p
