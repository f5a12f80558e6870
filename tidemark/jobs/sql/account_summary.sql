-- Current account versions with gross activity totals from the fact (DuckDB).
WITH acc AS (
  SELECT md5(coalesce(CAST(account_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
      coalesce(strftime(dbt_valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_dbt_utils_surrogate_key_null_')) AS account_sk, *
  FROM account_history WHERE dbt_valid_to IS NULL
), act AS (
  SELECT account_id, count(*) AS n, sum(amount) AS total, avg(amount) AS av,
    sum(CASE WHEN transaction_type = 'DEPOSIT' THEN amount ELSE 0 END) AS dep,
    sum(CASE WHEN transaction_type = 'WITHDRAWAL' THEN amount ELSE 0 END) AS wd,
    max(transaction_date) AS last_t
  FROM transaction_facts WHERE account_id IS NOT NULL GROUP BY account_id
)
SELECT acc.account_sk, acc.account_id, acc.customer_id, acc.account_type, acc.account_status, acc.currency,
  acc.balance, acc.created_at, coalesce(n, 0) AS total_transactions, coalesce(total, 0) AS total_amount,
  coalesce(av, 0) AS avg_transaction, coalesce(dep, 0) AS deposits, coalesce(wd, 0) AS withdrawals,
  last_t AS last_transaction
FROM acc LEFT JOIN act ON acc.account_id = act.account_id
