-- Opening balance plus completed credits minus debits, per account row (DuckDB).
WITH t AS (SELECT * FROM bank_transactions WHERE transaction_status = 'COMPLETED' AND amount IS NOT NULL),
legs AS (
  SELECT account_id, amount AS cr, 0 AS db FROM t WHERE transaction_type = 'DEPOSIT'
  UNION ALL SELECT account_id, 0, amount FROM t WHERE transaction_type IN ('WITHDRAWAL', 'TRANSFER')
  UNION ALL SELECT related_account_id, amount, 0 FROM t WHERE transaction_type = 'TRANSFER' AND related_account_id IS NOT NULL
), s AS (SELECT account_id, sum(cr) AS cr, sum(db) AS db FROM legs GROUP BY account_id)
SELECT a.account_id, a.balance AS opening_balance, coalesce(s.cr, 0) AS credits, coalesce(s.db, 0) AS debits,
  a.balance + coalesce(s.cr, 0) - coalesce(s.db, 0) AS closing_balance
FROM bank_accounts a LEFT JOIN s ON a.account_id = s.account_id
