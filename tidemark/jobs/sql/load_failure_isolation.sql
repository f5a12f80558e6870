-- Each listed landing file judged loadable or failed, with the first reason (DuckDB).
WITH s AS (
  SELECT source_file, count(*) AS n,
    count(*) FILTER (WHERE (ingestion_timestamp IS NOT NULL AND TRY_CAST(ingestion_timestamp AS TIMESTAMP) IS NULL)
                        OR (kafka_timestamp IS NOT NULL AND TRY_CAST(kafka_timestamp AS TIMESTAMP) IS NULL)) AS bad
  FROM landing_records GROUP BY source_file
), j AS (
  SELECT f.source_path, f.table_name, coalesce(s.n, 0) AS rows_read, f.footer_rows,
    CASE WHEN f.footer_rows IS NULL THEN 'unreadable' WHEN coalesce(s.n, 0) <> f.footer_rows THEN 'row_count_mismatch'
         WHEN coalesce(s.bad, 0) > 0 THEN 'bad_timestamp' END AS reason
  FROM landing_files f LEFT JOIN s ON f.source_path = s.source_file
)
SELECT source_path, table_name, rows_read, footer_rows, reason IS NULL AS loadable, reason FROM j
