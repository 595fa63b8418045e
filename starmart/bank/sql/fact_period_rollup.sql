-- Balance, flows and active accounts per currency and reporting period.
WITH s AS (SELECT * FROM (${account_monthly_snapshot}) JOIN bank_accounts USING (account_id)),
periods AS (
    SELECT period_type, period_end, min(month_end) AS first_month
    FROM (${reporting_periods}) WHERE period_end <= DATE '2024-12-31' GROUP BY ALL
),
seen AS (SELECT *, date_key >= first_month AS inside FROM periods JOIN s ON date_key <= period_end)
SELECT currency_id, period_type, period_end,
       sum(inflow_amount + outflow_amount)::DECIMAL(28,2) AS closing_balance,
       count(DISTINCT account_id) FILTER (inside) AS active_accounts,
       sum(if(inside, inflow_transactions_quantity, 0))::BIGINT AS inflow_transactions_quantity,
       sum(if(inside, inflow_amount, 0))::DECIMAL(28,2) AS inflow_amount,
       sum(if(inside, outflow_transactions_quantity, 0))::BIGINT AS outflow_transactions_quantity,
       sum(if(inside, outflow_amount, 0))::DECIMAL(28,2) AS outflow_amount,
       sum(if(inside, outflow_transactions_quantity_atm, 0))::BIGINT AS outflow_transactions_quantity_atm,
       sum(if(inside, outflow_amount_atm, 0))::DECIMAL(28,2) AS outflow_amount_atm
FROM seen GROUP BY ALL
