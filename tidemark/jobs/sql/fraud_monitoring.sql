-- Every fact row with its account's clock-hour count and fraud flag (DuckDB).
WITH hourly AS (
  SELECT account_id, date_trunc('hour', transaction_date) AS h, count(*) AS n
  FROM transaction_facts WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
  GROUP BY ALL
)
SELECT f.transaction_sk, f.transaction_id, f.account_id, f.customer_id, f.amount, f.transaction_type,
  f.transaction_status, f.transaction_date, hourly.n AS transactions_per_hour,
  CASE WHEN f.amount >= 10000 THEN 'HIGH_VALUE' WHEN hourly.n >= 10 THEN 'HIGH_FREQUENCY' ELSE 'NORMAL' END AS fraud_flag
FROM transaction_facts f LEFT JOIN hourly
  ON f.account_id = hourly.account_id AND date_trunc('hour', f.transaction_date) = hourly.h
