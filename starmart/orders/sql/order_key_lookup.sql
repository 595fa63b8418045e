-- Every line with the item version valid at its change time.
WITH versions AS (
    SELECT *, row_number() OVER (ORDER BY valid_from, stock_item_id) AS number,
           lead(valid_from, 1, 'infinity') OVER (PARTITION BY stock_item_id ORDER BY valid_from) AS valid_to
    FROM (${item_versions})
)
SELECT order_id, last_modified_when, l.stock_item_id, quantity, l.unit_price,
       coalesce(number, 0) AS stock_item_key, valid_from AS version_valid_from, v.unit_price AS list_price
FROM order_lines l LEFT JOIN versions v
  ON v.stock_item_id = l.stock_item_id AND valid_from <= last_modified_when AND last_modified_when < valid_to
