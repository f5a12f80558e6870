-- Broker records at or before their topic's landed mark that were never landed (DuckDB).
WITH marks AS (
  SELECT kafka_topic AS topic, max(TRY_CAST(kafka_timestamp AS TIMESTAMP)) AS mark
  FROM landing_records GROUP BY ALL HAVING max(TRY_CAST(kafka_timestamp AS TIMESTAMP)) IS NOT NULL
)
SELECT m.topic, m."partition", m."offset", m."timestamp" AS broker_time,
  m.value IS NOT NULL AND octet_length(m.value) > 0 AS has_value
FROM change_messages m JOIN marks ON m.topic = marks.topic
WHERE date_trunc('millisecond', m."timestamp") <= marks.mark
  AND NOT EXISTS (SELECT 1 FROM landing_records l WHERE l.kafka_topic = m.topic
    AND l.kafka_partition = m."partition" AND l.kafka_offset = m."offset")
