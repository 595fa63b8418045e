-- The keyed fact per currency, employee and quarter.
WITH quarters AS (
    SELECT last_day(unnest(generate_series(DATE '2022-03-01', DATE '2024-12-01', INTERVAL 3 MONTH))) AS period_end
),
seen AS (
    SELECT *, date_key >= date_trunc('quarter', period_end) AS inside,
           date_key = max(date_key) OVER (PARTITION BY account_key, period_end) AS is_latest
    FROM (${load_fact_account_monthly}) JOIN quarters ON date_key <= period_end
)
SELECT currency_key, employee_key, period_end,
       coalesce(sum(current_balance) FILTER (is_latest), 0)::DECIMAL(28,2) AS closing_balance,
       count(DISTINCT account_key) FILTER (inside) AS active_accounts,
       sum(if(inside, inflow_transactions_quantity, 0))::BIGINT AS inflow_transactions_quantity,
       sum(if(inside, inflow_amount, 0))::DECIMAL(28,2) AS inflow_amount,
       sum(if(inside, outflow_transactions_quantity, 0))::BIGINT AS outflow_transactions_quantity,
       sum(if(inside, outflow_amount, 0))::DECIMAL(28,2) AS outflow_amount,
       sum(if(inside, outflow_transactions_quantity_atm, 0))::BIGINT AS outflow_transactions_quantity_atm,
       sum(if(inside, outflow_amount_atm, 0))::DECIMAL(28,2) AS outflow_amount_atm
FROM seen GROUP BY ALL
