-- The keyed monthly account fact.
SELECT row_number() OVER (ORDER BY account_id, date_key) AS account_details_key,
       customer_key, currency_key, employee_key, account_key, date_key,
       current_balance::DECIMAL(18,2) AS current_balance,
       inflow_transactions_quantity, inflow_amount::DECIMAL(18,2) AS inflow_amount,
       outflow_transactions_quantity, outflow_amount::DECIMAL(18,2) AS outflow_amount,
       outflow_transactions_quantity_atm, outflow_amount_atm::DECIMAL(18,2) AS outflow_amount_atm
FROM (${fact_candidates}) WHERE fits
