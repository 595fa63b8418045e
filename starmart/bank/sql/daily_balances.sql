-- The closing balance of each account on each day with a transaction.
SELECT DISTINCT account_id, day, sum(coalesce(amount, 0)) OVER (PARTITION BY account_id ORDER BY day) AS balance
FROM (${usable_transactions})
