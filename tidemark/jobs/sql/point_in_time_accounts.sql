-- Account versions valid at 2025-03-10 12:00:00 (DuckDB).
SELECT account_id, customer_id, account_type, account_status, currency, balance, dbt_valid_from
FROM account_history
WHERE dbt_valid_from <= TIMESTAMP '2025-03-10 12:00:00'
  AND (dbt_valid_to IS NULL OR TIMESTAMP '2025-03-10 12:00:00' < dbt_valid_to)
