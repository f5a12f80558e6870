-- Account versions with their MD5 surrogate key (DuckDB).
SELECT account_id, dbt_valid_from, md5(coalesce(CAST(account_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(strftime(dbt_valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_dbt_utils_surrogate_key_null_')) AS account_sk FROM account_history
