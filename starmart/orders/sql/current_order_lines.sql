-- The lines of each order's latest revision.
SELECT * FROM (${identified_order_lines})
QUALIFY last_modified_when = max(last_modified_when) OVER (PARTITION BY order_id)
