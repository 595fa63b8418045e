-- The order fact after loads at the start of 2023, 2024 and 2025.
WITH lines AS (
    SELECT * FROM (${order_lines_with_totals}) WHERE last_modified_when <= TIMESTAMP '2025-01-01'
    QUALIFY last_modified_when = max(last_modified_when) OVER (PARTITION BY order_id)
),
city AS (SELECT city_id AS id, row_number() OVER (ORDER BY city_id) AS place FROM cities),
buyer AS (SELECT customer_id AS id, row_number() OVER (ORDER BY customer_id) AS place FROM bank_customers),
person AS (SELECT person_id AS id, row_number() OVER (ORDER BY person_id) AS place FROM people)
SELECT l.* EXCLUDE (last_modified_when),
       coalesce(city.place, 0) AS city_key, coalesce(buyer.place, 0) AS customer_key,
       coalesce(item.stock_item_key, 0) AS stock_item_key,
       coalesce(seller.place, 0) AS salesperson_key, coalesce(picker.place, 0) AS picker_key,
       last_modified_when, greatest(1, year(last_modified_when - INTERVAL 1 MICROSECOND) - 2021) AS lineage_key
FROM lines l
LEFT JOIN city ON city.id = city_id
LEFT JOIN buyer ON buyer.id = customer_id
LEFT JOIN person seller ON seller.id = salesperson_id
LEFT JOIN person picker ON picker.id = picker_id
LEFT JOIN (${load_dim_stock_item}) item
  ON item.stock_item_id = l.stock_item_id AND valid_from <= last_modified_when
 AND last_modified_when < coalesce(valid_to, 'infinity')
