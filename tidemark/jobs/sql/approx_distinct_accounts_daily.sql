-- Transactions and distinct accounts per day (DuckDB, exact).
SELECT CAST(transaction_date AS DATE) AS day, count(*) AS transactions, count(DISTINCT account_id) AS active_accounts
FROM bank_transactions WHERE transaction_date IS NOT NULL GROUP BY ALL
