-- Current customer versions with holdings and lifetime activity (DuckDB).
WITH cust AS (
  SELECT md5(coalesce(CAST(customer_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
      coalesce(strftime(dbt_valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_dbt_utils_surrogate_key_null_')) AS customer_sk, *
  FROM customer_history WHERE dbt_valid_to IS NULL
), hold AS (
  SELECT customer_id, count(account_id) AS accounts, sum(balance) AS bal
  FROM account_history WHERE dbt_valid_to IS NULL GROUP BY customer_id
), act AS (
  SELECT customer_id, count(transaction_id) AS n, sum(amount) AS total,
    sum(CASE WHEN transaction_type = 'DEPOSIT' THEN amount ELSE 0 END) AS dep,
    sum(CASE WHEN transaction_type = 'WITHDRAWAL' THEN amount ELSE 0 END) AS wd,
    max(transaction_date) AS last_t
  FROM transaction_facts WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT cust.customer_sk, cust.customer_id, cust.first_name, cust.last_name, cust.email, cust.phone,
  cust.created_at, coalesce(accounts, 0) AS total_accounts, coalesce(bal, 0) AS current_total_balance,
  coalesce(n, 0) AS total_transactions, coalesce(total, 0) AS lifetime_transaction_amount,
  coalesce(dep, 0) AS total_deposits, coalesce(wd, 0) AS total_withdrawals, last_t AS last_transaction
FROM cust LEFT JOIN hold ON cust.customer_id = hold.customer_id
LEFT JOIN act ON cust.customer_id = act.customer_id
