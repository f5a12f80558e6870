-- Newest broker and landed offsets and unlanded records per topic partition (DuckDB).
WITH landed AS (
  SELECT kafka_topic AS topic, kafka_partition AS "partition", max(kafka_offset) AS landed_max_offset
  FROM landing_records GROUP BY ALL
)
SELECT m.topic, m."partition", max(m."offset") AS broker_max_offset, max(l.landed_max_offset) AS landed_max_offset,
  count(*) FILTER (WHERE l.landed_max_offset IS NULL OR m."offset" > l.landed_max_offset) AS unlanded_records
FROM change_messages m LEFT JOIN landed l ON m.topic = l.topic AND m."partition" = l."partition"
GROUP BY ALL
