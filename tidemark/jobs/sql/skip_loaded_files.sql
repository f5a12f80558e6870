-- Listed landing files without a SUCCESS audit row (DuckDB).
SELECT * FROM landing_files WHERE source_path NOT IN (SELECT source_path FROM ingestion_audit WHERE status = 'SUCCESS')
