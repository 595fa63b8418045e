-- Each known account's earliest transaction of every month.
SELECT account_id, month_end AS date_key, transaction_id, transaction_date, amount,
       customer_id, currency_id, employee_id
FROM (${usable_transactions}) JOIN bank_accounts USING (account_id)
QUALIFY row_number() OVER (PARTITION BY account_id, month_end ORDER BY transaction_date, transaction_id) = 1
