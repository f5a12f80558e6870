-- Transfer totals between each sending and receiving account (DuckDB).
SELECT account_id AS from_account, related_account_id AS to_account, count(*) AS transfers,
  coalesce(sum(amount) FILTER (WHERE transaction_status = 'COMPLETED'), 0) AS completed_amount,
  min(transaction_date) AS first_at, max(transaction_date) AS last_at
FROM bank_transactions
WHERE transaction_type = 'TRANSFER' AND account_id IS NOT NULL AND related_account_id IS NOT NULL
GROUP BY ALL
