-- Every row of the order feed by what loads through the start of 2025, with text lengths enforced, make of it.
WITH judged AS (
    SELECT *,
           CASE WHEN coalesce(last_modified_when, received_at) > TIMESTAMP '2025-01-01' THEN 'pending'
                WHEN order_id IS NULL OR last_modified_when IS NULL THEN 'incomplete'
                WHEN bool_or(length(description) > 100 OR length(package) > 50)
                         OVER (PARTITION BY order_id, last_modified_when) THEN 'too_long' END AS set_aside
    FROM order_lines
),
latest AS (
    SELECT *, max(last_modified_when) FILTER (set_aside IS NULL) OVER (PARTITION BY order_id) AS stored_when FROM judged
)
SELECT last_day(last_modified_when) AS change_month,
       coalesce(set_aside, if(last_modified_when = stored_when, 'stored', 'superseded')) AS disposition,
       count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(quantity * unit_price::DECIMAL(38,2)), 0) AS total_amount
FROM latest GROUP BY ALL
