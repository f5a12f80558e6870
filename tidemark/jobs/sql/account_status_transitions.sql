-- Status changes between consecutive account versions (DuckDB).
WITH h AS (SELECT DISTINCT * FROM account_history WHERE dbt_valid_from IS NOT NULL),
o AS (
  SELECT account_id, account_status, dbt_valid_from,
    lag(account_status) OVER w AS prev_status, row_number() OVER w AS rn
  FROM h WINDOW w AS (PARTITION BY account_id ORDER BY dbt_valid_from ASC NULLS FIRST,
    updated_at ASC NULLS FIRST, source_lsn ASC NULLS FIRST)
)
SELECT account_id, prev_status AS from_status, account_status AS to_status, dbt_valid_from AS changed_at
FROM o WHERE rn > 1 AND prev_status IS DISTINCT FROM account_status
