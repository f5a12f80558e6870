-- Current accounts and their total balance per customer (DuckDB).
SELECT customer_id, count(account_id) AS total_accounts, sum(balance) AS current_total_balance
FROM account_history WHERE dbt_valid_to IS NULL GROUP BY customer_id
