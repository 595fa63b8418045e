-- The months whose spend is more than five median deviations above the account's median.
WITH spends AS (
    SELECT account_id, month_end AS date_key, -sum(amount)::DECIMAL(34,4) AS spend
    FROM (${usable_transactions}) WHERE amount < 0 GROUP BY ALL
),
centred AS (
    SELECT *, median(spend) OVER (PARTITION BY account_id) AS usual
    FROM spends QUALIFY count(*) OVER (PARTITION BY account_id) >= 6
),
scaled AS (SELECT *, median(abs(spend - usual)) OVER (PARTITION BY account_id) AS deviation FROM centred)
SELECT account_id, date_key, spend::DECIMAL(28,2) AS spend, usual::DOUBLE AS median_spend,
       deviation::DOUBLE AS median_deviation, (spend - usual)::DOUBLE / deviation::DOUBLE AS score
FROM scaled WHERE deviation > 0 AND spend - usual > 5 * deviation
