-- Current Active accounts without a transaction in the 7 days up to 2025-03-15 07:00 (DuckDB).
SELECT a.account_id, a.customer_id, a.balance,
  (SELECT max(transaction_date) FROM transaction_facts f WHERE f.account_id = a.account_id) AS last_transaction
FROM account_history a
WHERE a.dbt_valid_to IS NULL AND a.account_status = 'Active'
  AND NOT EXISTS (SELECT 1 FROM transaction_facts f WHERE f.account_id = a.account_id
    AND f.transaction_date BETWEEN TIMESTAMP '2025-03-08 07:00:00' AND TIMESTAMP '2025-03-15 07:00:00')
