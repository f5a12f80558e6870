-- The hundred accounts with the largest gross amount (DuckDB).
WITH t AS (
  SELECT account_id, coalesce(sum(amount), 0) AS total_amount, count(*) AS transactions
  FROM transaction_facts WHERE account_id IS NOT NULL GROUP BY account_id
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, account_id ASC) AS INTEGER) AS rank_no,
    account_id, total_amount, transactions FROM t
) WHERE rank_no <= 100
