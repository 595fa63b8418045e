-- Current order lines by salesperson, year and quarter, with subtotals.
WITH lines AS (
    SELECT *, year(order_date)::INTEGER AS order_year, quarter(order_date)::INTEGER AS order_quarter
    FROM (${current_order_lines})
),
totals AS (
    SELECT CASE grouping(salesperson_id, order_year, order_quarter)
               WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' WHEN 3 THEN 'salesperson' ELSE 'total' END AS level,
           salesperson_id, order_year, order_quarter,
           count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
           coalesce(sum(line_value), 0) AS total_excluding_tax,
           coalesce(sum(round(line_value * tax_rate * 0.01, 2)), 0) AS tax_amount
    FROM lines GROUP BY ROLLUP (salesperson_id, order_year, order_quarter) HAVING count(*) > 0
)
SELECT level, salesperson_id, order_year, order_quarter, full_name,
       order_count, customer_count, total_excluding_tax, tax_amount
FROM totals LEFT JOIN people ON person_id = salesperson_id
