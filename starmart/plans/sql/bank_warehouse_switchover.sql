-- The fact as loaded from what was known on 15 June 2024, and as loaded from the whole tables.
WITH earlier AS (
    WITH ledger AS (FROM main.ledger WHERE posted_at < TIMESTAMP '2024-06-16'),
    bank_accounts AS (FROM main.bank_accounts SEMI JOIN ledger USING (account_id)),
    bank_customers AS (FROM main.bank_customers SEMI JOIN bank_accounts USING (customer_id))
    SELECT f.* REPLACE (row_number() OVER (ORDER BY f.account_id, date_key) AS account_details_key)
    FROM (${fact_with_source_ids}) f
    SEMI JOIN ledger l ON l.account_id = f.account_id AND last_day(transaction_date) = date_key
                      AND transaction_date::DATE BETWEEN DATE '2022-01-16' AND DATE '2024-06-15'
)
SELECT 'stopped' AS stage, * FROM earlier
UNION ALL
SELECT 'reloaded', * FROM (${fact_with_source_ids})
