-- Fact rows with their account's clock-hour count (DuckDB).
WITH hourly AS (
  SELECT account_id, date_trunc('hour', transaction_date) AS h, count(*) AS n FROM transaction_facts
  WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
)
SELECT f.transaction_id, f.account_id, f.transaction_date, hourly.n AS transactions_per_hour
FROM transaction_facts f LEFT JOIN hourly ON f.account_id = hourly.account_id AND date_trunc('hour', f.transaction_date) = hourly.h
