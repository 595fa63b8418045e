-- The second half of 2024 for the accounts of active customers that an account adviser looks after.
SELECT account_id, date_key, customer_id, employee_id, currency_id, current_balance, inflow_amount, outflow_amount
FROM (${account_monthly_snapshot})
JOIN bank_accounts USING (account_id) JOIN bank_customers USING (customer_id) JOIN bank_employees USING (employee_id)
WHERE is_active AND upper(rtrim(job_title, ' ')) = 'ACCOUNT ADVISER' AND year(date_key) = 2024 AND month(date_key) > 6
