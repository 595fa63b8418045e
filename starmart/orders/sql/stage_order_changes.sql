-- Each order's latest revision at the start of 2024, if it is later than the start of 2023.
SELECT * FROM (${order_lines_with_totals})
WHERE last_modified_when <= TIMESTAMP '2024-01-01'
QUALIFY last_modified_when = max(last_modified_when) OVER (PARTITION BY order_id)
    AND last_modified_when > TIMESTAMP '2023-01-01'
