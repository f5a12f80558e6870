-- Landing files still to load, oldest path first, with earlier failed attempts (DuckDB).
WITH p AS (
  SELECT source_path, table_name FROM landing_files
  WHERE source_path NOT IN (SELECT source_path FROM ingestion_audit WHERE status = 'SUCCESS')
), f AS (
  SELECT source_path, count(*) AS n, arg_max(error_message, (started_at, error_message)) AS last_error
  FROM ingestion_audit WHERE status = 'FAILED' GROUP BY source_path
)
SELECT p.source_path, p.table_name, coalesce(f.n, 0) AS failed_attempts, f.last_error,
  CAST(row_number() OVER (ORDER BY p.source_path) AS INTEGER) AS load_order
FROM p LEFT JOIN f ON p.source_path = f.source_path
