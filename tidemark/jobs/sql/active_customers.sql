-- Distinct customers with a transaction in the 1, 7 and 30 days up to each day (DuckDB).
WITH a AS (SELECT DISTINCT customer_id, CAST(transaction_date AS DATE) AS day FROM transaction_facts WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM a)
SELECT d.day, count(DISTINCT customer_id) FILTER (a.day = d.day) AS daily_active,
  count(DISTINCT customer_id) FILTER (a.day > d.day - 7) AS weekly_active, count(DISTINCT customer_id) AS monthly_active
FROM days d LEFT JOIN a ON a.day <= d.day AND a.day > d.day - 30
GROUP BY d.day
