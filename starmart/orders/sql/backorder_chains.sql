-- Every order with the root that its parents lead to; an order that no root reaches is in or behind a cycle.
WITH RECURSIVE named AS (SELECT order_id, min(backorder_id) AS parent FROM (${current_order_lines}) GROUP BY ALL),
linked AS (SELECT o.order_id, p.order_id AS parent_order_id FROM named o LEFT JOIN named p ON p.order_id = o.parent),
families AS (
    SELECT order_id, order_id AS root_order_id, 0 AS depth FROM linked WHERE parent_order_id IS NULL
    UNION ALL
    SELECT l.order_id, root_order_id, depth + 1 FROM families f JOIN linked l ON parent_order_id = f.order_id
)
SELECT *, nullif(count(root_order_id) OVER (PARTITION BY root_order_id), 0) AS family_size,
       root_order_id IS NULL AS in_cycle
FROM linked LEFT JOIN families USING (order_id)
