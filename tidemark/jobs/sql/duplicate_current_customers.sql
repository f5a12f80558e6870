-- Customers with more than one current version (DuckDB).
SELECT customer_id, count(*) AS current_versions FROM customer_history
WHERE dbt_valid_to IS NULL GROUP BY customer_id HAVING count(*) > 1
