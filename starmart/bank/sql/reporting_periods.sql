-- The four reporting periods that hold each month, from the ledger's first month to its last or December 2024.
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(transaction_date)),
                                  greatest(max(transaction_date), TIMESTAMP '2024-12-01'), INTERVAL 1 MONTH)) AS m
    FROM ledger
)
SELECT last_day(m) AS month_end,
       unnest(['month', 'quarter', 'half', 'year']) AS period_type,
       last_day(make_date(year(m), unnest([month(m), quarter(m) * 3, if(month(m) <= 6, 6, 12), 12]), 1)) AS period_end
FROM months
