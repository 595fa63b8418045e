-- The rows of each fact source that arrive later than an allowance.
WITH delays AS (
    SELECT 'ledger' AS table_name, epoch_us(posted_at) - epoch_us(transaction_date) AS micros FROM ledger
    UNION ALL SELECT 'order_lines', epoch_us(received_at) - epoch_us(last_modified_when) FROM order_lines
),
allowances AS (
    SELECT table_name, unnest([60, 300, 3600, 86400, 7 * 86400, 30 * 86400, 90 * 86400])::BIGINT AS allowance_seconds
    FROM (VALUES ('ledger'), ('order_lines')) tables (table_name)
)
SELECT table_name, allowance_seconds, count(micros) AS row_count,
       count(*) FILTER (micros > allowance_seconds * 1000000) AS late_count,
       late_count / nullif(row_count, 0) AS late_share
FROM allowances LEFT JOIN delays USING (table_name) GROUP BY table_name, allowance_seconds
