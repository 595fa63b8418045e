-- Every transaction, numbered in time order.
SELECT row_number() OVER (ORDER BY transaction_date NULLS FIRST, transaction_id) AS transaction_key, *
FROM (SELECT DISTINCT transaction_id, account_id, transaction_date, amount FROM ledger)
