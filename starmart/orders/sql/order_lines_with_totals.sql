-- The lines of all revisions with their three totals; an overflowing total is null.
SELECT order_id, order_date, backorder_id, description, package, quantity, unit_price, tax_rate,
       try_cast(line_value AS DECIMAL(18,2)) AS total_excluding_tax,
       try_cast(round(total_excluding_tax::DECIMAL(38,2) * tax_rate * 0.01, 2) AS DECIMAL(18,2)) AS tax_amount,
       try_cast(line_value + tax_amount AS DECIMAL(18,2)) AS total_including_tax,
       city_id, customer_id, stock_item_id, salesperson_id, picker_id, last_modified_when
FROM (${identified_order_lines})
