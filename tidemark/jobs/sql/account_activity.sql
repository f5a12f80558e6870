-- Per-account activity from the fact (DuckDB).
SELECT account_id, count(*) AS total_transactions, sum(amount) AS total_amount, avg(amount) AS avg_transaction,
  sum(CASE WHEN transaction_type = 'DEPOSIT' THEN amount ELSE 0 END) AS deposits,
  sum(CASE WHEN transaction_type = 'WITHDRAWAL' THEN amount ELSE 0 END) AS withdrawals,
  max(transaction_date) AS last_transaction
FROM transaction_facts WHERE account_id IS NOT NULL GROUP BY account_id
