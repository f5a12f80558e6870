-- Loaded landing files and the processed path each moves to (DuckDB).
WITH s AS (
  SELECT source_file, count(*) AS n,
    count(*) FILTER (WHERE (ingestion_timestamp IS NOT NULL AND TRY_CAST(ingestion_timestamp AS TIMESTAMP) IS NULL)
                        OR (kafka_timestamp IS NOT NULL AND TRY_CAST(kafka_timestamp AS TIMESTAMP) IS NULL)) AS bad
  FROM landing_records GROUP BY source_file
)
SELECT f.source_path, regexp_replace(f.source_path, '^raw/', 'processed/') AS archived_path
FROM landing_files f LEFT JOIN s ON f.source_path = s.source_file
WHERE f.footer_rows IS NOT NULL AND coalesce(s.n, 0) = f.footer_rows AND coalesce(s.bad, 0) = 0
  AND f.source_path NOT IN (SELECT source_path FROM ingestion_audit WHERE status = 'SUCCESS')
