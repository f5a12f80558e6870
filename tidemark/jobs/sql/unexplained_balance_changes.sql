-- Accounts whose balance moved by another amount than their completed transactions (DuckDB).
-- Records whose bytes are not valid UTF-8 hold no readable JSON and are left out.
WITH m AS (
  SELECT DISTINCT topic, "partition" AS p, "offset" AS o, TRY_CAST(decode(value) AS VARCHAR) AS payload FROM change_messages
  WHERE value IS NOT NULL AND TRY(decode(value)) IS NOT NULL
), c AS (SELECT *, payload AS j FROM m WHERE json_valid(payload)),
a AS (
  SELECT TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.account_id') AS DECIMAL(38,0)) AS BIGINT) AS account_id, TRY_CAST(json_extract_string(j, '$.after.balance') AS DECIMAL(18,2)) AS balance, json_extract_string(j, '$.op') AS op, TRY_CAST(TRY_CAST(json_extract_string(j, '$.source.lsn') AS DECIMAL(38,0)) AS BIGINT) AS lsn, p, o
  FROM c WHERE topic LIKE '%.accounts'
), b AS (
  SELECT account_id, arg_min(balance, (lsn, p, o)) FILTER (op IN ('r', 'c')) AS opening_balance, arg_max(balance, (lsn, p, o)) AS latest_balance
  FROM a WHERE account_id IS NOT NULL AND balance IS NOT NULL AND lsn IS NOT NULL GROUP BY account_id
), t AS (
  SELECT json_extract_string(j, '$.after.transaction_id') AS transaction_id, TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.account_id') AS DECIMAL(38,0)) AS BIGINT) AS account_id, TRY_CAST(TRY_CAST(json_extract_string(j, '$.after.related_account_id') AS DECIMAL(38,0)) AS BIGINT) AS related_account_id,
    json_extract_string(j, '$.after.transaction_type') AS kind, json_extract_string(j, '$.after.transaction_status') AS status, TRY_CAST(json_extract_string(j, '$.after.amount') AS DECIMAL(18,2)) AS amount,
    json_extract_string(j, '$.op') AS op, TRY_CAST(TRY_CAST(json_extract_string(j, '$.source.lsn') AS DECIMAL(38,0)) AS BIGINT) AS lsn, p, o
  FROM c WHERE topic LIKE '%.transactions'
), l AS (
  SELECT * FROM t WHERE transaction_id IS NOT NULL AND op IS DISTINCT FROM 'd'
    AND transaction_id NOT IN (SELECT transaction_id FROM t WHERE op = 'r' AND transaction_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY lsn DESC NULLS FIRST, p DESC, o DESC) = 1
), legs AS (
  SELECT account_id, CASE WHEN kind = 'DEPOSIT' THEN amount ELSE -amount END AS leg FROM l
  WHERE status = 'COMPLETED' AND amount IS NOT NULL AND kind IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER')
  UNION ALL SELECT related_account_id, amount FROM l WHERE status = 'COMPLETED' AND amount IS NOT NULL AND kind = 'TRANSFER' AND related_account_id IS NOT NULL
), s AS (SELECT account_id, sum(leg) AS posted FROM legs GROUP BY account_id)
SELECT b.*, coalesce(s.posted, 0) AS posted_amount, latest_balance - opening_balance - coalesce(s.posted, 0) AS difference
FROM b LEFT JOIN s USING (account_id)
WHERE opening_balance IS NOT NULL AND latest_balance - opening_balance - coalesce(s.posted, 0) <> 0
