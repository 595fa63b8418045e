-- The account-months with money moving after 00:00 of their last day.
WITH t AS (${usable_transactions}),
missed AS (
    SELECT account_id, month_end AS date_key, count(*) AS missed_count,
           sum(greatest(amount, 0))::DECIMAL(28,2) AS missed_inflow,
           sum(least(amount, 0))::DECIMAL(28,2) AS missed_outflow
    FROM t WHERE amount <> 0 AND transaction_date > month_end::TIMESTAMP GROUP BY ALL
)
SELECT m.*,
       coalesce(sum(amount) FILTER (transaction_date <= date_key::TIMESTAMP), 0)::DECIMAL(28,2) AS midnight_balance,
       sum(amount)::DECIMAL(28,2) AS whole_day_balance
FROM missed m JOIN t ON t.account_id = m.account_id AND day <= date_key
GROUP BY ALL
