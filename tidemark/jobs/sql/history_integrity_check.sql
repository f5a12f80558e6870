-- Type 2 history law violations per key and problem (DuckDB).
SELECT 'customers' AS table_name, customer_id AS entity_id, 'many_open' AS problem, count(*) AS rows
FROM customer_history WHERE dbt_valid_to IS NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'customers', customer_id, 'reversed', count(*) FROM customer_history WHERE dbt_valid_to <= dbt_valid_from GROUP BY customer_id
UNION ALL
SELECT 'customers', customer_id, 'null_start', count(*) FROM customer_history WHERE dbt_valid_from IS NULL GROUP BY customer_id
UNION ALL
SELECT 'customers', a.customer_id, 'overlap', count(*) FROM (SELECT *, row_number() OVER () AS rid FROM customer_history) a
WHERE a.dbt_valid_from IS NOT NULL AND EXISTS (
  SELECT 1 FROM (SELECT *, row_number() OVER () AS rid FROM customer_history) b
  WHERE b.customer_id = a.customer_id AND b.rid <> a.rid AND b.dbt_valid_from IS NOT NULL
    AND greatest(a.dbt_valid_from, b.dbt_valid_from)
        < least(coalesce(a.dbt_valid_to, TIMESTAMP '9999-12-31'), coalesce(b.dbt_valid_to, TIMESTAMP '9999-12-31')))
GROUP BY a.customer_id
UNION ALL
SELECT 'accounts' AS table_name, account_id AS entity_id, 'many_open' AS problem, count(*) AS rows
FROM account_history WHERE dbt_valid_to IS NULL GROUP BY account_id HAVING count(*) > 1
UNION ALL
SELECT 'accounts', account_id, 'reversed', count(*) FROM account_history WHERE dbt_valid_to <= dbt_valid_from GROUP BY account_id
UNION ALL
SELECT 'accounts', account_id, 'null_start', count(*) FROM account_history WHERE dbt_valid_from IS NULL GROUP BY account_id
UNION ALL
SELECT 'accounts', a.account_id, 'overlap', count(*) FROM (SELECT *, row_number() OVER () AS rid FROM account_history) a
WHERE a.dbt_valid_from IS NOT NULL AND EXISTS (
  SELECT 1 FROM (SELECT *, row_number() OVER () AS rid FROM account_history) b
  WHERE b.account_id = a.account_id AND b.rid <> a.rid AND b.dbt_valid_from IS NOT NULL
    AND greatest(a.dbt_valid_from, b.dbt_valid_from)
        < least(coalesce(a.dbt_valid_to, TIMESTAMP '9999-12-31'), coalesce(b.dbt_valid_to, TIMESTAMP '9999-12-31')))
GROUP BY a.account_id
