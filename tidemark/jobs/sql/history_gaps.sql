-- Time between versions of each key that no version covers (DuckDB).
WITH h AS (
  SELECT 'customers' AS table_name, customer_id AS entity_id, dbt_valid_from, coalesce(dbt_valid_to, TIMESTAMP '9999-12-31') AS ends
  FROM customer_history WHERE dbt_valid_from IS NOT NULL
  UNION ALL
  SELECT 'accounts', account_id, dbt_valid_from, coalesce(dbt_valid_to, TIMESTAMP '9999-12-31') FROM account_history WHERE dbt_valid_from IS NOT NULL
), o AS (
  SELECT *, max(ends) OVER (PARTITION BY table_name, entity_id ORDER BY dbt_valid_from, ends ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
  FROM h
)
SELECT table_name, entity_id, covered AS gap_start, dbt_valid_from AS gap_end, epoch_us(dbt_valid_from - covered) / 1e6 AS gap_seconds
FROM o WHERE covered < dbt_valid_from
