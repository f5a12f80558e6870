-- Fact rows with the start of their clock hour (DuckDB).
SELECT transaction_id, transaction_date, date_trunc('hour', transaction_date) AS hour_start FROM transaction_facts
