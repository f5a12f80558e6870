-- Account dimension: one row per history version with surrogate key and current flag (DuckDB).
SELECT
  md5(coalesce(CAST(account_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
      coalesce(strftime(dbt_valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_dbt_utils_surrogate_key_null_')) AS account_sk,
  account_id, customer_id, account_type, account_status, currency, CAST(balance AS DECIMAL(18,2)) AS balance,
  created_at, updated_at, dbt_valid_from AS effective_from, dbt_valid_to AS effective_to,
  dbt_valid_to IS NULL AS is_current
FROM account_history
