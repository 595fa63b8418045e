-- The balance that each employee looks after, ranked per currency and half-year.
WITH halves AS (
    SELECT period_end AS half_end, min(month_end) AS first_month
    FROM (${reporting_periods}) WHERE period_type = 'half' AND period_end <= DATE '2024-12-31' GROUP BY ALL
),
portfolios AS (
    SELECT employee_id, currency_id, half_end, job_title,
           coalesce(sum(amount), 0)::DECIMAL(28,2) AS closing_balance,
           coalesce(sum(amount) FILTER (month_end >= first_month), 0)::DECIMAL(28,2) AS net_flow,
           count(DISTINCT customer_id) FILTER (month_end >= first_month) AS active_customers
    FROM (${usable_transactions})
    JOIN bank_accounts USING (account_id) JOIN bank_employees USING (employee_id) JOIN halves ON day <= half_end
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY currency_id, half_end ORDER BY closing_balance DESC) AS balance_rank
FROM portfolios
