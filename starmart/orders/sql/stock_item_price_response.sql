-- A least-squares line through log quantity against log price, per item.
SELECT stock_item_id, count(*) AS line_count,
       covar_pop(ln(quantity), ln(unit_price)) / var_pop(ln(unit_price)) AS elasticity,
       avg(ln(quantity)) - elasticity * avg(ln(unit_price)) AS intercept,
       corr(ln(quantity), ln(unit_price)) ** 2 AS r_squared
FROM (${current_order_lines}) WHERE stock_item_id IS NOT NULL AND quantity > 0 AND unit_price > 0
GROUP BY stock_item_id HAVING count(*) >= 10 AND count(DISTINCT unit_price) > 1 AND count(DISTINCT quantity) > 1
