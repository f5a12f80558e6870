-- Each broker record with the table its topic routes to (DuckDB).
SELECT regexp_extract(topic, '[^.]*$') AS table_name, topic, "partition", "offset" FROM change_messages
