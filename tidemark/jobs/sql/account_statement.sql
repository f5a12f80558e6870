-- Completed legs per account in time order with a running total (DuckDB).
WITH t AS (SELECT * FROM bank_transactions WHERE transaction_status = 'COMPLETED' AND amount IS NOT NULL),
legs AS (
  SELECT account_id, transaction_id, transaction_date, transaction_type, amount AS leg_amount FROM t WHERE transaction_type = 'DEPOSIT'
  UNION ALL SELECT account_id, transaction_id, transaction_date, transaction_type, -amount FROM t WHERE transaction_type IN ('WITHDRAWAL', 'TRANSFER')
  UNION ALL SELECT related_account_id, transaction_id, transaction_date, transaction_type, amount FROM t WHERE transaction_type = 'TRANSFER' AND related_account_id IS NOT NULL
)
SELECT account_id, transaction_id, transaction_date, transaction_type, leg_amount,
  sum(leg_amount) OVER (PARTITION BY account_id ORDER BY transaction_date ASC NULLS FIRST, transaction_id ASC NULLS FIRST,
    leg_amount ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM legs
