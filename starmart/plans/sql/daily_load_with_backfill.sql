-- The order fact after three daily loads that saw only what had arrived, and a backfill, which counts as run 4.
WITH runs AS (
    SELECT run, day + INTERVAL '190987 milliseconds' AS clock, day - INTERVAL '110 seconds' AS cutoff,
           lag(cutoff, 1, '-infinity') OVER (ORDER BY run) AS previous
    FROM (VALUES (1, DATE '2022-07-01'), (2, DATE '2023-07-01'), (3, DATE '2025-01-01')) days (run, day)
),
arrivals AS (SELECT stock_item_id, valid_from, min(received_at) AS received_at FROM stock_item_arrivals GROUP BY ALL),
versions AS (
    SELECT stock_item_id, valid_from, if(coalesce(received_at, valid_from) <= clock, run, 4) AS added_in,
           row_number() OVER (ORDER BY added_in, valid_from, stock_item_id) AS version_key
    FROM (${load_dim_stock_item}) LEFT JOIN arrivals USING (stock_item_id, valid_from)
    JOIN runs ON valid_from > previous AND valid_from <= cutoff
),
revisions AS (
    SELECT order_id, last_modified_when, max(if(received_at <= clock, run, 4)) AS whole_in
    FROM order_lines JOIN runs ON last_modified_when > previous AND last_modified_when <= cutoff GROUP BY ALL
),
fact AS (
    WITH order_lines AS (FROM main.order_lines WHERE last_modified_when <= (SELECT max(cutoff) FROM runs))
    FROM (${load_fact_order})
)
SELECT f.* REPLACE (coalesce(version_key, 0) AS stock_item_key,
                    2 * max(greatest(whole_in, added_in)::BIGINT) OVER (PARTITION BY f.order_id) AS lineage_key)
FROM fact f JOIN revisions USING (order_id, last_modified_when)
ASOF LEFT JOIN versions v ON v.stock_item_id = f.stock_item_id AND valid_from <= f.last_modified_when
