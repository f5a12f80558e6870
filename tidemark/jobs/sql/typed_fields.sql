-- Landed account records: key and time text beside lenient typed values, and the typed balance (DuckDB).
WITH p AS (SELECT CASE WHEN json_valid(payload) THEN payload END AS j FROM landing_records WHERE kafka_topic LIKE '%.accounts')
SELECT json_extract_string(j, '$.after.account_id') AS account_id_text,
  TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.account_id') AS DECIMAL(38,0)) AS BIGINT) AS account_id,
  TRY_CAST(json_extract_string(j, '$.after.balance') AS DECIMAL(18,2)) AS balance,
  json_extract_string(j, '$.after.updated_at') AS updated_at_text,
  TRY_CAST(json_extract_string(j, '$.after.updated_at') AS TIMESTAMP) AS updated_at
FROM p
