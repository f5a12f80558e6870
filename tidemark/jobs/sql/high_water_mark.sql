-- The fact's latest ingestion time, or 1900-01-01 (DuckDB).
SELECT coalesce(max(ingestion_timestamp), TIMESTAMP '1900-01-01') AS high_water_mark FROM transaction_facts
