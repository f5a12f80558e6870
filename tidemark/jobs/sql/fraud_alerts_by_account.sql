-- Per account: flagged transaction counts by rule, flagged amount, first and last flagged time (DuckDB).
WITH hourly AS (
  SELECT account_id, date_trunc('hour', transaction_date) AS h, count(*) AS n
  FROM transaction_facts WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
), fm AS (
  SELECT f.*, hourly.n AS per_hour,
    CASE WHEN f.amount >= 10000 THEN 'HIGH_VALUE' WHEN hourly.n >= 10 THEN 'HIGH_FREQUENCY' ELSE 'NORMAL' END AS flag
  FROM transaction_facts f LEFT JOIN hourly
    ON f.account_id = hourly.account_id AND date_trunc('hour', f.transaction_date) = hourly.h
)
SELECT account_id, count(*) FILTER (WHERE flag = 'HIGH_VALUE') AS high_value,
  count(*) FILTER (WHERE flag = 'HIGH_FREQUENCY') AS high_frequency,
  coalesce(sum(amount), 0) AS flagged_amount, min(transaction_date) AS first_flagged,
  max(transaction_date) AS last_flagged
FROM fm WHERE account_id IS NOT NULL AND flag <> 'NORMAL' GROUP BY account_id
