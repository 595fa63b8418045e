-- The accounts without a transaction in the second half of 2024.
SELECT a.account_id, customer_id, currency_id, is_active AS customer_is_active,
       max(transaction_date) AS last_transaction_date, (DATE '2024-12-31' - max(day))::INTEGER AS idle_days,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS balance
FROM bank_accounts a LEFT JOIN bank_customers USING (customer_id)
LEFT JOIN (${usable_transactions}) t ON t.account_id = a.account_id AND day <= DATE '2024-12-31'
GROUP BY ALL HAVING count(*) FILTER (day >= DATE '2024-07-01') = 0
