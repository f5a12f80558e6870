-- Every landed transaction change, row image typed (DuckDB).
WITH p AS (SELECT CASE WHEN json_valid(payload) THEN payload END AS j FROM landing_records WHERE kafka_topic LIKE '%.transactions')
SELECT json_extract_string(j, '$.after.transaction_id') AS transaction_id, TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.account_id') AS DECIMAL(38,0)) AS BIGINT) AS account_id, json_extract_string(j, '$.after.transaction_type') AS transaction_type, TRY_CAST(json_extract_string(j, '$.after.amount') AS DECIMAL(18,2)) AS amount, TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.related_account_id') AS DECIMAL(38,0)) AS BIGINT) AS related_account_id, json_extract_string(j, '$.after.transaction_status') AS transaction_status, TRY_CAST(json_extract_string(j, '$.after.transaction_date') AS TIMESTAMP) AS transaction_date FROM p
