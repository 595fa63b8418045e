-- Every month of each account, from its first transaction through December 2024.
SELECT account_id, last_day(unnest(generate_series(first_month, DATE '2024-12-01', INTERVAL 1 MONTH))) AS date_key
FROM (SELECT account_id, date_trunc('month', min(day)) AS first_month FROM (${usable_transactions}) GROUP BY ALL)
