-- The monthly fact against the legacy rows that have all keys and fit the legacy table.
WITH legacy AS (
    SELECT customer_key, currency_key, employee_key, account_key, w.* EXCLUDE (transaction_id), count(*) AS old_rows
    FROM (${fact_account_monthly_as_written}) w JOIN bank_accounts USING (account_id)
    JOIN (${load_dim_customer}) USING (customer_id) JOIN (${load_dim_currency}) USING (currency_id)
    JOIN (${load_dim_employee}) USING (employee_id) JOIN (${load_dim_account}) USING (account_id)
    WHERE coalesce(abs(current_balance), 0) < 10000000000000000
      AND inflow_amount <= 2147483647 AND outflow_amount >= -2147483648
    GROUP BY ALL
),
compared AS (
    SELECT customer_key, currency_key, employee_key, account_key, date_key, account_details_key, old_rows,
           n.current_balance IS NOT DISTINCT FROM o.current_balance AS same_balance,
           [trunc(n.inflow_amount), trunc(n.outflow_amount), trunc(n.outflow_amount_atm)]
               = [o.inflow_amount, o.outflow_amount, o.outflow_amount_atm] AS same_units,
           (n.current_balance::DECIMAL(28,2) - o.current_balance)::DECIMAL(28,2) AS current_balance_diff,
           n.inflow_transactions_quantity - o.inflow_transactions_quantity
               AS inflow_transactions_quantity_diff,
           (n.inflow_amount::DECIMAL(28,2) - o.inflow_amount)::DECIMAL(28,2) AS inflow_amount_diff,
           n.outflow_transactions_quantity - o.outflow_transactions_quantity
               AS outflow_transactions_quantity_diff,
           (n.outflow_amount::DECIMAL(28,2) - o.outflow_amount)::DECIMAL(28,2) AS outflow_amount_diff,
           n.outflow_transactions_quantity_atm - o.outflow_transactions_quantity_atm
               AS outflow_transactions_quantity_atm_diff,
           (n.outflow_amount_atm::DECIMAL(28,2) - o.outflow_amount_atm)::DECIMAL(28,2) AS outflow_amount_atm_diff
    FROM (${load_fact_account_monthly}) n
    FULL JOIN legacy o USING (customer_key, currency_key, employee_key, account_key, date_key)
)
SELECT customer_key, currency_key, employee_key, account_key, date_key,
       CASE WHEN old_rows IS NULL THEN 'only_new'
            WHEN account_details_key IS NULL THEN 'only_old'
            WHEN NOT same_balance OR NOT same_units OR inflow_transactions_quantity_diff != 0
                 OR outflow_transactions_quantity_diff != 0 OR outflow_transactions_quantity_atm_diff != 0
                THEN 'different'
            WHEN inflow_amount_diff = 0 AND outflow_amount_diff = 0 AND outflow_amount_atm_diff = 0 THEN 'equal'
            ELSE 'cents' END AS status,
       coalesce(old_rows, 0) AS old_rows, COLUMNS('_diff')
FROM compared
