-- Current customers' holdings and activity with fraud-flag counts (DuckDB).
WITH hourly AS (
  SELECT account_id, date_trunc('hour', transaction_date) AS h, count(*) AS n
  FROM transaction_facts WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
), fm AS (
  SELECT f.*, hourly.n AS per_hour,
    CASE WHEN f.amount >= 10000 THEN 'HIGH_VALUE' WHEN hourly.n >= 10 THEN 'HIGH_FREQUENCY' ELSE 'NORMAL' END AS flag
  FROM transaction_facts f LEFT JOIN hourly
    ON f.account_id = hourly.account_id AND date_trunc('hour', f.transaction_date) = hourly.h
),
cust AS (SELECT * FROM customer_history WHERE dbt_valid_to IS NULL),
hold AS (
  SELECT customer_id, count(account_id) AS accounts, sum(balance) AS bal
  FROM account_history WHERE dbt_valid_to IS NULL GROUP BY customer_id
), act AS (
  SELECT customer_id, count(transaction_id) AS n FROM transaction_facts
  WHERE customer_id IS NOT NULL GROUP BY customer_id
), fl AS (
  SELECT customer_id, count(*) AS flagged, count(*) FILTER (WHERE flag = 'HIGH_VALUE') AS hv,
    count(*) FILTER (WHERE flag = 'HIGH_FREQUENCY') AS hf
  FROM fm WHERE customer_id IS NOT NULL AND flag <> 'NORMAL' GROUP BY customer_id
)
SELECT cust.customer_id, coalesce(accounts, 0) AS total_accounts, coalesce(bal, 0) AS current_total_balance,
  coalesce(n, 0) AS total_transactions, coalesce(flagged, 0) AS flagged, coalesce(hv, 0) AS high_value,
  coalesce(hf, 0) AS high_frequency
FROM cust LEFT JOIN hold USING (customer_id) LEFT JOIN act USING (customer_id) LEFT JOIN fl USING (customer_id)
