-- The lines that belong to a revision, with their exact value.
SELECT *, quantity * unit_price::DECIMAL(38,2) AS line_value
FROM order_lines WHERE order_id IS NOT NULL AND last_modified_when IS NOT NULL
