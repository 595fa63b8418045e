-- Month-end balance and monthly flows per account.
WITH t AS (${usable_transactions}),
months AS (SELECT DISTINCT account_id, month_end AS date_key FROM t)
SELECT m.account_id, date_key,
       sum(amount)::DECIMAL(28,2) AS current_balance,
       count(*) FILTER (month_end = date_key AND amount > 0) AS inflow_transactions_quantity,
       coalesce(sum(amount) FILTER (month_end = date_key AND amount > 0), 0)::DECIMAL(28,2) AS inflow_amount,
       count(*) FILTER (month_end = date_key AND amount < 0) AS outflow_transactions_quantity,
       coalesce(sum(amount) FILTER (month_end = date_key AND amount < 0), 0)::DECIMAL(28,2) AS outflow_amount,
       count(*) FILTER (month_end = date_key AND amount < 0 AND is_atm) AS outflow_transactions_quantity_atm,
       coalesce(sum(amount) FILTER (month_end = date_key AND amount < 0 AND is_atm), 0)::DECIMAL(28,2)
           AS outflow_amount_atm
FROM months m JOIN t ON t.account_id = m.account_id AND t.day <= m.date_key
GROUP BY ALL
