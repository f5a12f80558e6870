-- Every landed account change, row image typed (DuckDB).
WITH p AS (SELECT CASE WHEN json_valid(payload) THEN payload END AS j FROM landing_records WHERE kafka_topic LIKE '%.accounts')
SELECT TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.account_id') AS DECIMAL(38,0)) AS BIGINT) AS account_id, TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.customer_id') AS DECIMAL(38,0)) AS BIGINT) AS customer_id, json_extract_string(j, '$.after.account_type') AS account_type, json_extract_string(j, '$.after.account_status') AS account_status, json_extract_string(j, '$.after.currency') AS currency, TRY_CAST(json_extract_string(j, '$.after.balance') AS DECIMAL(18,2)) AS balance, TRY_CAST(json_extract_string(j, '$.after.created_at') AS TIMESTAMP) AS created_at, TRY_CAST(json_extract_string(j, '$.after.updated_at') AS TIMESTAMP) AS updated_at FROM p
