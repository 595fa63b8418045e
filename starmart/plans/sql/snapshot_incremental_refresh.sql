-- The snapshot rebuilt in full after each of three loads; a row shows the last load in which it differed.
WITH loads (load, cutoff) AS (
    VALUES (1, TIMESTAMP '2024-07-01'), (2, TIMESTAMP '2024-12-01'), (3, TIMESTAMP 'infinity')
),
builds AS (
    SELECT account_id, month_end AS date_key, count(*) AS transaction_count,
           sum(greatest(amount, 0))::DECIMAL(28,2) AS inflow_amount,
           sum(least(amount, 0))::DECIMAL(28,2) AS outflow_amount,
           sum(sum(coalesce(amount, 0))) OVER (PARTITION BY load, account_id ORDER BY month_end)::DECIMAL(28,2)
               AS current_balance,
           load
    FROM (${usable_transactions}) JOIN loads ON posted_at <= cutoff GROUP BY load, account_id, month_end
),
compared AS (
    SELECT *, lag([transaction_count, inflow_amount, outflow_amount, current_balance]) OVER history
                  IS DISTINCT FROM [transaction_count, inflow_amount, outflow_amount, current_balance] AS differs
    FROM builds WINDOW history AS (PARTITION BY account_id, date_key ORDER BY load)
)
SELECT * EXCLUDE (load, differs), max(load) FILTER (differs) OVER (PARTITION BY account_id, date_key) AS changed_in_load
FROM compared QUALIFY load = 3
