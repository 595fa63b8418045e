-- The snapshot rows that the fact load considers, with their keys and whether they fit the fact.
SELECT s.*, customer_key, currency_key, employee_key, account_key,
       customer_key + currency_key + employee_key + account_key IS NOT NULL
           AND greatest(abs(current_balance), inflow_amount, -outflow_amount) < 10000000000000000 AS fits
FROM (${account_monthly_snapshot}) s JOIN bank_accounts USING (account_id)
LEFT JOIN (${load_dim_customer}) USING (customer_id)
LEFT JOIN (${load_dim_currency}) USING (currency_id)
LEFT JOIN (${load_dim_employee}) USING (employee_id)
LEFT JOIN (${load_dim_account}) USING (account_id)
WHERE year(date_key) BETWEEN 2022 AND 2024
