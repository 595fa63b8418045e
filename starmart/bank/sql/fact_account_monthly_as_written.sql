-- The legacy fact: a row per transaction, months that end at midnight, copies counted, flows without cents.
WITH spine AS (
    SELECT transaction_id, account_id, month_end AS date_key
    FROM (${usable_transactions}) SEMI JOIN bank_accounts USING (account_id)
    WHERE year(day) BETWEEN 2022 AND 2024
),
seen AS (
    SELECT m.*, amount, if(last_day(transaction_date) = date_key, amount, NULL) AS flow,
           location_id IN (${atm_locations}) AS is_atm
    FROM (SELECT DISTINCT account_id, date_key FROM spine) m
    LEFT JOIN ledger l ON l.account_id = m.account_id AND transaction_date <= date_key::TIMESTAMP
),
measures AS (
    SELECT account_id, date_key, sum(amount)::DECIMAL(28,2) AS current_balance,
           count(*) FILTER (flow > 0) AS inflow_transactions_quantity,
           trunc(coalesce(sum(flow) FILTER (flow > 0), 0))::BIGINT AS inflow_amount,
           count(*) FILTER (flow < 0) AS outflow_transactions_quantity,
           trunc(coalesce(sum(flow) FILTER (flow < 0), 0))::BIGINT AS outflow_amount,
           count(*) FILTER (flow < 0 AND is_atm) AS outflow_transactions_quantity_atm,
           trunc(coalesce(sum(flow) FILTER (flow < 0 AND is_atm), 0))::BIGINT AS outflow_amount_atm
    FROM seen GROUP BY ALL
)
SELECT * FROM spine JOIN measures USING (account_id, date_key)
