-- Month-end balances with 1% charged on each overdrawn one.
WITH RECURSIVE months AS (
    SELECT m.account_id, date_key, coalesce(sum(amount), 0)::DECIMAL(28,2) AS net_flow,
           row_number() OVER (PARTITION BY m.account_id ORDER BY date_key) AS n
    FROM (${account_months}) m
    LEFT JOIN (${usable_transactions}) t ON t.account_id = m.account_id AND month_end = date_key
    GROUP BY 1, 2
),
accrued AS (
    SELECT account_id, 0::BIGINT AS n, 0::DECIMAL(28,2) AS interest, 0::DECIMAL(28,2) AS closing_balance
    FROM months WHERE n = 1
    UNION ALL
    SELECT m.account_id, m.n, round(least(closing_balance + net_flow, 0) * 0.01, 2) AS charge,
           closing_balance + net_flow + charge
    FROM accrued a JOIN months m ON m.account_id = a.account_id AND m.n = a.n + 1
)
SELECT account_id, date_key, net_flow, interest, closing_balance FROM months JOIN accrued USING (account_id, n)
