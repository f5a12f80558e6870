-- End-of-day balance and status per account for 2025-03-01 to 2025-03-14 (DuckDB).
WITH days AS (
  SELECT CAST(d AS DATE) AS day, d + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS e
  FROM generate_series(TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-14', INTERVAL 1 DAY) g(d)
), m AS (
  SELECT days.day, h.account_id, h.balance, h.account_status,
    row_number() OVER (PARTITION BY days.day, h.account_id ORDER BY h.dbt_valid_from DESC, h.updated_at DESC NULLS LAST) AS rn
  FROM days JOIN account_history h
    ON h.dbt_valid_from <= days.e AND (h.dbt_valid_to IS NULL OR days.e < h.dbt_valid_to)
)
SELECT day, account_id, balance, account_status FROM m WHERE rn = 1
