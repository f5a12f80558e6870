-- Fact rows whose amount is zero or negative (DuckDB).
SELECT transaction_sk, transaction_id, account_id, amount FROM transaction_facts WHERE amount <= 0
