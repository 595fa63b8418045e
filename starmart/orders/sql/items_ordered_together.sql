-- The pairs of items on at least three of the same orders.
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS orders
    FROM (SELECT DISTINCT order_id, stock_item_id AS item FROM (${current_order_lines})
          WHERE quantity > 0 AND stock_item_id IS NOT NULL)
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.item < b.item
GROUP BY a.item, b.item, a.orders, b.orders HAVING count(*) >= 3
