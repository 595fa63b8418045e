-- Runs of days beyond the allowed overdraft.
WITH b AS (${daily_balances}),
days AS (
    SELECT account_id, unnest(generate_series(min(day), DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM b GROUP BY account_id
),
breaches AS (
    SELECT *, day - row_number() OVER (PARTITION BY account_id ORDER BY day)::INTEGER AS spell
    FROM days ASOF JOIN b USING (account_id, day) JOIN bank_accounts USING (account_id)
    WHERE balance + coalesce(allowed_overdraft, 0) < 0
)
SELECT account_id, min(day) AS start_date, max(day) AS end_date, count(*)::INTEGER AS day_count,
       min(balance)::DECIMAL(28,2) AS lowest_balance, max(day) = DATE '2024-12-31' AS is_open, customer_id, currency_id
FROM breaches GROUP BY account_id, spell, customer_id, currency_id
