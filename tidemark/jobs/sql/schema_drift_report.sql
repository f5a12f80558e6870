-- Row-image fields outside the declared schema of their table (DuckDB).
WITH p AS (
  SELECT regexp_extract(kafka_topic, '[^.]*$') AS table_name, TRY_CAST(kafka_timestamp AS TIMESTAMP) AS ts,
    json_extract(payload, '$.after') AS a
  FROM landing_records WHERE json_valid(payload)
), f AS (
  SELECT table_name, ts, unnest(json_keys(a)) AS field_name FROM p WHERE json_type(a) = 'OBJECT'
)
SELECT table_name, field_name, count(*) AS records, min(ts) AS first_seen, max(ts) AS last_seen
FROM f
WHERE (table_name = 'customers' AND field_name NOT IN ('customer_id', 'first_name', 'last_name', 'email', 'phone', 'created_at', 'updated_at'))
   OR (table_name = 'accounts' AND field_name NOT IN ('account_id', 'customer_id', 'account_type', 'balance', 'currency', 'account_status', 'created_at', 'updated_at'))
   OR (table_name = 'transactions' AND field_name NOT IN ('transaction_id', 'account_id', 'transaction_type', 'amount', 'related_account_id', 'transaction_status', 'transaction_date'))
GROUP BY ALL
