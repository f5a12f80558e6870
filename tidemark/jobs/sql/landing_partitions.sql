-- Landed records: partition columns beside the UTC parts of the landing time (DuckDB).
SELECT source_file, "year", "month", "day", "hour",
  year(TRY_CAST(ingestion_timestamp AS TIMESTAMP)) AS ingest_year, month(TRY_CAST(ingestion_timestamp AS TIMESTAMP)) AS ingest_month,
  day(TRY_CAST(ingestion_timestamp AS TIMESTAMP)) AS ingest_day, hour(TRY_CAST(ingestion_timestamp AS TIMESTAMP)) AS ingest_hour
FROM landing_records
