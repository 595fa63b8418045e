-- Statistics over the closing balances of all days of each active month. The mean is rounded in whole cents.
WITH b AS (${daily_balances}),
days AS (
    SELECT *, unnest(generate_series(date_trunc('month', date_key), date_key, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT account_id, last_day(day) AS date_key FROM b)
),
closed AS (SELECT days.*, coalesce(balance, 0) AS balance FROM days ASOF LEFT JOIN b USING (account_id, day))
SELECT account_id, date_key,
       ((sign(sum(balance)) * (((abs(sum(balance)) * 200)::HUGEINT + count(*)) // (2 * count(*))))::DECIMAL(30,0)
           * 0.01)::DECIMAL(28,2) AS average_balance,
       min(balance)::DECIMAL(28,2) AS min_balance, max(balance)::DECIMAL(28,2) AS max_balance,
       count(*) FILTER (balance < 0)::INTEGER AS negative_days
FROM closed GROUP BY ALL
