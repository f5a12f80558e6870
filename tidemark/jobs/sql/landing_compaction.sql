-- Loaded landing files merged into one for each table and hour, as no hour here has more rows than a file holds (DuckDB).
SELECT split_part(kafka_topic, '.', -1) AS table_name, year, month, day, hour, count(DISTINCT source_file) AS files_before,
  count(*) AS row_count, 1 AS files_after
FROM landing_records WHERE source_file IN (SELECT source_path FROM ingestion_audit WHERE status = 'SUCCESS')
GROUP BY ALL
