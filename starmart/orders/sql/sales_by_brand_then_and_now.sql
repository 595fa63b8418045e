-- Current order lines by the item's brand at the time and by its latest brand.
WITH based AS (
    SELECT *, unnest(['as_was', 'as_is']) AS basis, unnest([last_modified_when, 'infinity']) AS seen_at
    FROM (${current_order_lines})
)
SELECT basis, year(order_date)::INTEGER AS order_year, upper(rtrim(v.brand, ' ')) AS brand, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity, coalesce(sum(line_value), 0) AS total_excluding_tax
FROM based l ASOF LEFT JOIN (${item_versions}) v ON v.stock_item_id = l.stock_item_id AND valid_from <= seen_at
GROUP BY 1, 2, 3
