-- Broker records landed more than once (DuckDB).
SELECT kafka_topic, kafka_partition, kafka_offset, count(*) AS copies, count(DISTINCT source_file) AS files,
  min(TRY_CAST(ingestion_timestamp AS TIMESTAMP)) AS first_ingested,
  max(TRY_CAST(ingestion_timestamp AS TIMESTAMP)) AS last_ingested,
  (count(*) FILTER (WHERE payload IS NULL) = count(*))
    OR (count(*) FILTER (WHERE payload IS NULL) = 0 AND count(DISTINCT payload) = 1) AS same_payload
FROM landing_records GROUP BY ALL HAVING count(*) > 1
