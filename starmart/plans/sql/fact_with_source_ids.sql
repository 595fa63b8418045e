-- The keyed monthly fact with the ids that its keys stand for.
SELECT COLUMNS('^(account_details|customer|currency|employee)_key'), account_key,
       customer_id, currency_id, employee_id, account_id, date_key, current_balance, COLUMNS('^(in|out)flow_')
FROM (${load_fact_account_monthly}) JOIN (${load_dim_account}) USING (account_key) JOIN bank_accounts USING (account_id)
