-- Account versions with a negative balance (DuckDB).
SELECT md5(coalesce(CAST(account_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
      coalesce(strftime(dbt_valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_dbt_utils_surrogate_key_null_')) AS account_sk,
  account_id, balance, dbt_valid_from AS effective_from, dbt_valid_to IS NULL AS is_current
FROM account_history WHERE balance < 0
