-- The items that differ between an order's consecutive revisions.
WITH lines AS (
    SELECT *, dense_rank() OVER (PARTITION BY order_id ORDER BY last_modified_when) AS n
    FROM (${identified_order_lines})
),
items AS (SELECT order_id, n, stock_item_id, coalesce(sum(quantity), 0)::BIGINT AS quantity FROM lines GROUP BY ALL),
pairs AS (
    SELECT coalesce(a.order_id, b.order_id) AS order_id, coalesce(a.n + 1, b.n) AS n,
           coalesce(a.stock_item_id, b.stock_item_id) AS stock_item_id,
           a.quantity AS old_quantity, b.quantity AS new_quantity
    FROM items a FULL JOIN items b
      ON b.order_id = a.order_id AND b.n = a.n + 1 AND b.stock_item_id IS NOT DISTINCT FROM a.stock_item_id
)
SELECT order_id, last_modified_when, stock_item_id,
       CASE WHEN old_quantity IS NULL THEN 'added' WHEN new_quantity IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       old_quantity, new_quantity
FROM pairs JOIN (SELECT DISTINCT order_id, n, last_modified_when FROM lines) USING (order_id, n)
WHERE n > 1 AND old_quantity IS DISTINCT FROM new_quantity
