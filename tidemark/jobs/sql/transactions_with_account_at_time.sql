-- Fact transactions with the account version that was valid at their time (DuckDB).
WITH f AS (SELECT row_number() OVER () AS row_no, transaction_id, account_id, transaction_date, amount FROM transaction_facts),
j AS (
  SELECT f.*, h.customer_id, h.account_type, h.account_status, h.currency, h.balance, h.dbt_valid_from AS valid_from,
    row_number() OVER (PARTITION BY f.row_no ORDER BY h.dbt_valid_from DESC NULLS LAST, h.updated_at DESC NULLS LAST,
      h.source_lsn DESC NULLS LAST, h.kafka_partition DESC NULLS LAST, h.kafka_offset DESC NULLS LAST) AS place
  FROM f LEFT JOIN account_history h ON h.account_id = f.account_id AND h.dbt_valid_from <= f.transaction_date
    AND (h.dbt_valid_to IS NULL OR h.dbt_valid_to > f.transaction_date)
)
SELECT transaction_id, account_id, transaction_date, amount, customer_id, account_type, account_status, currency, balance, valid_from
FROM j WHERE place = 1
