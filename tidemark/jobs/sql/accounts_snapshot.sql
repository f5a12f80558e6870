-- Account history advanced by one run (DuckDB); run_ts 2025-04-02 00:00:00.
WITH p AS (
  SELECT CASE WHEN json_valid(payload) THEN payload END AS j, *
  FROM landing_records WHERE kafka_topic LIKE '%.accounts'
), t AS (
  SELECT
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.account_id') AS DECIMAL(38,0)) AS BIGINT) AS account_id,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.customer_id') AS DECIMAL(38,0)) AS BIGINT) AS customer_id,
    json_extract_string(j, '$.after.account_type') AS account_type,
    json_extract_string(j, '$.after.account_status') AS account_status,
    json_extract_string(j, '$.after.currency') AS currency,
    TRY_CAST(json_extract_string(j, '$.after.balance') AS DECIMAL(18,2)) AS balance,
    TRY_CAST(json_extract_string(j, '$.after.created_at') AS TIMESTAMP) AS created_at,
    TRY_CAST(json_extract_string(j, '$.after.updated_at') AS TIMESTAMP) AS updated_at,
    json_extract_string(j, '$.op') AS cdc_operation,
    json_extract_string(j, '$.source.snapshot') AS snapshot_flag,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.source.lsn') AS DECIMAL(38,0)) AS BIGINT) AS source_lsn,
    TRY_CAST(TRY_CAST(json_extract_string(j, '$.source.txId') AS DECIMAL(38,0)) AS BIGINT) AS transaction_id,
    json_extract_string(j, '$.source.table') AS source_table,
    json_extract_string(j, '$.source.schema') AS source_schema,
    kafka_topic, kafka_partition, kafka_offset, kafka_key,
    TRY_CAST(kafka_timestamp AS TIMESTAMP) AS kafka_timestamp,
    TRY_CAST(ingestion_timestamp AS TIMESTAMP) AS ingestion_timestamp,
    source_file
  FROM p
),
stg AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS FIRST,
    source_lsn DESC NULLS FIRST, kafka_partition DESC NULLS FIRST, kafka_offset DESC NULLS FIRST,
    ingestion_timestamp DESC NULLS FIRST) AS rn
  FROM t WHERE account_id IS NOT NULL
) WHERE rn = 1),
src AS (SELECT * FROM stg WHERE cdc_operation IS DISTINCT FROM 'd'),
h AS (SELECT *, row_number() OVER () AS hid FROM account_history),
openr AS (
  SELECT hid, row_number() OVER (PARTITION BY account_id ORDER BY dbt_valid_from DESC NULLS LAST) AS rk
  FROM h WHERE dbt_valid_to IS NULL
),
o AS (SELECT h.* FROM h JOIN openr ON h.hid = openr.hid WHERE openr.rk = 1),
closed_end AS (SELECT account_id, max(dbt_valid_to) AS ce FROM h WHERE dbt_valid_to IS NOT NULL GROUP BY account_id),
passthru AS (SELECT * EXCLUDE (hid) FROM h WHERE hid NOT IN (SELECT hid FROM o)),
old AS (
  SELECT o.* EXCLUDE (dbt_valid_to, hid),
    CASE WHEN s.account_id IS NULL THEN TIMESTAMP '2025-04-02 00:00:00'
         WHEN s.updated_at > o.dbt_valid_from THEN s.updated_at
         ELSE o.dbt_valid_to END AS dbt_valid_to
  FROM o LEFT JOIN src s ON o.account_id = s.account_id
),
new AS (
  SELECT s.*,
    CASE WHEN o.hid IS NULL AND ce.ce IS NOT NULL AND (s.updated_at IS NULL OR s.updated_at <= ce.ce)
         THEN TIMESTAMP '2025-04-02 00:00:00' ELSE s.updated_at END AS dbt_valid_from,
    CAST(NULL AS TIMESTAMP) AS dbt_valid_to
  FROM src s LEFT JOIN o ON s.account_id = o.account_id LEFT JOIN closed_end ce ON s.account_id = ce.account_id
  WHERE o.hid IS NULL OR s.updated_at > o.dbt_valid_from
)
SELECT * FROM passthru
UNION ALL BY NAME SELECT * FROM old
UNION ALL BY NAME SELECT * FROM new
