-- Every ledger row under the first disposition that applies.
WITH classified AS (
    SELECT last_day(posted_at) AS posted_month, currency_id, amount,
           CASE WHEN row_number() OVER (PARTITION BY transaction_id) > 1 THEN 'copy'
                WHEN l.account_id IS NULL OR transaction_date IS NULL THEN 'incomplete'
                WHEN a.account_id IS NULL THEN 'unknown_account'
                WHEN year(transaction_date) NOT BETWEEN 2022 AND 2024 THEN 'outside_calendar'
                WHEN coalesce(amount, 0) = 0 THEN 'no_flow'
                WHEN amount > 0 THEN 'inflow' ELSE 'outflow' END AS disposition
    FROM ledger l LEFT JOIN bank_accounts a ON a.account_id = l.account_id
)
SELECT posted_month, currency_id, disposition, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount
FROM classified GROUP BY ALL
