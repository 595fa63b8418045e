-- The feeds' violations of the staging declarations.
WITH cells AS (
    SELECT 'stock_item_versions' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (quantity_per_outer, recommended_retail_price, photo))::VARCHAR
          FROM stock_item_versions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_lines', *
    FROM (SELECT description, package FROM order_lines) UNPIVOT (cell FOR column_name IN (description, package))
)
SELECT table_name, column_name, if(cell IS NULL, 'missing', 'too_long') AS rule,
       count(*) AS violation_count, max(length(cell))::INTEGER AS max_length
FROM cells
WHERE cell IS NULL OR length(cell) > CASE WHEN column_name IN ('stock_item', 'description') THEN 100
                                          WHEN column_name IN ('color', 'size') THEN 20 ELSE 50 END
GROUP BY ALL
UNION ALL
SELECT 'order_lines', 'total_excluding_tax', 'overflow', count(*), NULL
FROM order_lines WHERE abs(quantity * unit_price::DECIMAL(38,2)) >= 10000000000000000 HAVING count(*) > 0
