-- Balance and flows per customer, currency and active quarter.
WITH t AS (
    SELECT *, last_day(make_date(year(day), quarter(day) * 3, 1)) AS quarter_end
    FROM (${usable_transactions}) JOIN bank_accounts USING (account_id)
)
SELECT q.*,
       sum(coalesce(amount, 0))::DECIMAL(28,2) AS closing_balance,
       sum(greatest(amount, 0)) FILTER (t.quarter_end = q.quarter_end)::DECIMAL(28,2) AS inflow_amount,
       sum(least(amount, 0)) FILTER (t.quarter_end = q.quarter_end)::DECIMAL(28,2) AS outflow_amount,
       count(DISTINCT account_id) FILTER (t.quarter_end = q.quarter_end) AS active_accounts,
       sum(coalesce(amount, 0)) FILTER (day <= q.quarter_end - INTERVAL 1 YEAR)::DECIMAL(28,2) AS balance_year_ago
FROM (SELECT DISTINCT customer_id, currency_id, quarter_end FROM t) q
JOIN t ON t.customer_id IS NOT DISTINCT FROM q.customer_id AND t.currency_id IS NOT DISTINCT FROM q.currency_id
      AND day <= q.quarter_end
GROUP BY ALL
