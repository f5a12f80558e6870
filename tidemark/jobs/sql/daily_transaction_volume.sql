-- Daily count, amount and distinct accounts by type, status and currency (DuckDB).
SELECT CAST(transaction_date AS DATE) AS day, transaction_type, transaction_status, currency,
  count(*) AS transactions, coalesce(sum(amount), 0) AS total_amount, count(DISTINCT account_id) AS accounts
FROM transaction_facts GROUP BY ALL
