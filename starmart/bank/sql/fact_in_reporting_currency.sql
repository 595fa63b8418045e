-- The dense snapshot of known accounts, with balances at closing rates and flows at daily rates.
WITH rates AS (SELECT DISTINCT * FROM exchange_rates WHERE rate > 0),
converted AS (
    SELECT t.*, rate, round(amount::DECIMAL(32,2) * rate, 2) AS worth
    FROM (${usable_transactions}) t JOIN bank_accounts a USING (account_id)
    ASOF LEFT JOIN rates r ON r.currency_id = a.currency_id AND rate_date <= day
),
flows AS (
    SELECT account_id, month_end AS date_key, sum(worth) FILTER (amount > 0) AS inflow,
           sum(worth) FILTER (amount < 0) AS outflow, sum(worth) FILTER (amount < 0 AND is_atm) AS atm,
           count(*) FILTER (amount != 0 AND rate IS NULL) AS unconverted
    FROM converted GROUP BY ALL
)
SELECT account_id, date_key, a.currency_id, current_balance, rate AS closing_rate,
       round(current_balance * rate, 2)::DECIMAL(38,2) AS reporting_balance,
       coalesce(inflow, 0) AS reporting_inflow, coalesce(outflow, 0) AS reporting_outflow,
       coalesce(atm, 0) AS reporting_outflow_atm, coalesce(unconverted, 0) AS unconverted_count
FROM (${fact_account_monthly_dense}) JOIN bank_accounts a USING (account_id)
LEFT JOIN flows USING (account_id, date_key)
ASOF LEFT JOIN rates r ON r.currency_id = a.currency_id AND rate_date <= date_key
