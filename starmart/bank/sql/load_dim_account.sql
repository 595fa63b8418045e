-- The accounts that fit the dimension, keyed in id order.
SELECT row_number() OVER (ORDER BY account_id) AS account_key, account_id, account_number, allowed_overdraft
FROM bank_accounts
WHERE account_number IS NULL OR length(account_number) <= 20
