-- The balance at and after every transaction.
SELECT transaction_id, account_id, transaction_date, amount,
       sum(amount) OVER (PARTITION BY account_id ORDER BY transaction_date)::DECIMAL(28,2) AS balance_at_time,
       sum(amount) OVER (PARTITION BY account_id ORDER BY transaction_date, transaction_id)::DECIMAL(28,2)
           AS balance_after
FROM (${usable_transactions})
