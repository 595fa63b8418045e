-- The run log after three daily loads.
WITH runs AS (
    SELECT run, lag(cutoff_time) OVER (ORDER BY run) AS previous_cutoff, cutoff_time
    FROM (VALUES (1, TIMESTAMP '2024-06-30 23:58:10'), (2, TIMESTAMP '2024-12-30 23:58:10'),
                 (3, TIMESTAMP '2024-12-31 23:58:10')) cutoffs (run, cutoff_time)
),
loads AS (
    SELECT *, unnest(['StockItem', 'Order']) AS table_name, unnest([2 * run - 1, 2 * run])::BIGINT AS lineage_key
    FROM runs
),
stored AS (
    SELECT run, 'StockItem' AS table_name, valid_from AS changed
    FROM runs JOIN (${load_dim_stock_item}) ON valid_from <= cutoff_time
    UNION ALL
    SELECT run, 'Order', last_modified_when
    FROM runs JOIN (${identified_order_lines}) ON last_modified_when <= cutoff_time
    QUALIFY last_modified_when = max(last_modified_when) OVER (PARTITION BY run, order_id)
)
SELECT lineage_key, table_name, previous_cutoff, cutoff_time,
       count(*) FILTER (changed > coalesce(previous_cutoff, '-infinity')) AS staged_rows, count(changed) AS table_rows
FROM loads LEFT JOIN stored USING (run, table_name)
GROUP BY ALL
