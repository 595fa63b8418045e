-- The differences between the sales summaries, each built in full, at the start of 2023, 2024 and 2025.
WITH lines AS (
    SELECT * FROM range(1, 4) loads (lineage_key)
    JOIN (${order_lines_with_totals}) ON last_modified_when <= make_date(2022 + lineage_key, 1, 1)
    QUALIFY last_modified_when = max(last_modified_when) OVER (PARTITION BY lineage_key, order_id)
),
summaries AS (
    SELECT lineage_key, {order_month: last_day(order_date), stock_item_id: stock_item_id} AS item_month,
           {line_count: count(*), total_quantity: coalesce(sum(quantity), 0)::BIGINT,
            total_excluding_tax: coalesce(sum(total_excluding_tax), 0),
            tax_amount: coalesce(sum(tax_amount), 0)} AS sales
    FROM lines GROUP BY 1, 2
),
changes AS (
    SELECT lineage_key, item_month, sales, earlier
    FROM summaries
    FULL JOIN (SELECT lineage_key + 1 AS lineage_key, item_month, sales AS earlier FROM summaries)
        USING (lineage_key, item_month)
    WHERE lineage_key <= 3 AND sales IS DISTINCT FROM earlier
)
SELECT lineage_key, unnest(item_month), if(earlier IS NULL, 'insert', if(sales IS NULL, 'delete', 'update')) AS action,
       unnest(coalesce(sales, {line_count: 0, total_quantity: 0, total_excluding_tax: 0, tax_amount: 0}))
FROM changes
