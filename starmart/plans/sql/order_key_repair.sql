-- The orders with a line whose item version began after the start of 2024, with their right keys.
SELECT f.* EXCLUDE (lineage_key)
FROM (${load_fact_order}) f LEFT JOIN (${load_dim_stock_item}) USING (stock_item_key)
QUALIFY max(valid_from) OVER (PARTITION BY order_id) > TIMESTAMP '2024-01-01'
