-- Per-customer activity from the fact (DuckDB).
SELECT customer_id, count(transaction_id) AS total_transactions, sum(amount) AS lifetime_transaction_amount,
  sum(CASE WHEN transaction_type = 'DEPOSIT' THEN amount ELSE 0 END) AS total_deposits,
  sum(CASE WHEN transaction_type = 'WITHDRAWAL' THEN amount ELSE 0 END) AS total_withdrawals,
  max(transaction_date) AS last_transaction
FROM transaction_facts WHERE customer_id IS NOT NULL GROUP BY customer_id
