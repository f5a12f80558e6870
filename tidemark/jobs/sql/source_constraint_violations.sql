-- Source extract rows that break keys, required columns, lengths, references or ranges (DuckDB).
SELECT DISTINCT * FROM (
  SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS row_key, 'duplicate_key' AS rule FROM bank_customers GROUP BY customer_id HAVING count(*) > 1
  UNION ALL SELECT 'accounts', CAST(account_id AS VARCHAR), 'duplicate_key' FROM bank_accounts GROUP BY account_id HAVING count(*) > 1
  UNION ALL SELECT 'transactions', transaction_id, 'duplicate_key' FROM bank_transactions GROUP BY transaction_id HAVING count(*) > 1
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'required' FROM bank_customers WHERE first_name IS NULL OR last_name IS NULL OR email IS NULL
  UNION ALL SELECT 'accounts', CAST(account_id AS VARCHAR), 'required' FROM bank_accounts WHERE customer_id IS NULL OR account_type IS NULL OR balance IS NULL OR currency IS NULL
  UNION ALL SELECT 'transactions', transaction_id, 'required' FROM bank_transactions WHERE account_id IS NULL OR transaction_type IS NULL OR amount IS NULL OR transaction_status IS NULL
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'too_long' FROM bank_customers WHERE length(first_name) > 50 OR length(last_name) > 50 OR length(email) > 100 OR length(phone) > 20
  UNION ALL SELECT 'accounts', CAST(account_id AS VARCHAR), 'too_long' FROM bank_accounts WHERE length(currency) > 3 OR length(account_type) > 20 OR length(account_status) > 20
  UNION ALL SELECT 'transactions', transaction_id, 'too_long' FROM bank_transactions WHERE length(transaction_type) > 20 OR length(transaction_status) > 20
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'duplicate_email' FROM bank_customers c WHERE email IN (SELECT email FROM bank_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
  UNION ALL SELECT 'accounts', CAST(account_id AS VARCHAR), 'missing_customer' FROM bank_accounts a WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM bank_customers)
  UNION ALL SELECT 'transactions', transaction_id, 'missing_account' FROM bank_transactions WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM bank_accounts)
  UNION ALL SELECT 'transactions', transaction_id, 'missing_account' FROM bank_transactions WHERE related_account_id IS NOT NULL AND related_account_id NOT IN (SELECT account_id FROM bank_accounts)
  UNION ALL SELECT 'accounts', CAST(account_id AS VARCHAR), 'negative_balance' FROM bank_accounts WHERE balance < 0
  UNION ALL SELECT 'transactions', transaction_id, 'non_positive_amount' FROM bank_transactions WHERE amount <= 0
)
