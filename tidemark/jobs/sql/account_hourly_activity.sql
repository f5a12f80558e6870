-- Transactions and amount per account per clock hour (DuckDB).
SELECT account_id, date_trunc('hour', transaction_date) AS hour_start, count(*) AS transactions,
  coalesce(sum(amount), 0) AS total_amount
FROM transaction_facts WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
