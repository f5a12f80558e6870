-- Account versions whose customer appears in no customer version (DuckDB).
SELECT md5(coalesce(CAST(account_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
      coalesce(strftime(dbt_valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_dbt_utils_surrogate_key_null_')) AS account_sk,
  account_id, customer_id
FROM account_history a
WHERE a.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customer_history c WHERE c.customer_id = a.customer_id)
