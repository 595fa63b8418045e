-- The customers that fit the dimension, with their city, keyed in id order.
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, c.* EXCLUDE (city_id),
       name AS city_name, region, population
FROM bank_customers c JOIN cities USING (city_id)
WHERE length(first_name) <= 100 AND length(last_name) <= 100 AND is_active IS NOT NULL
  AND length(name) <= 50 AND length(region) <= 50
  AND (length(region_name) > 100 OR length(gender) > 1 OR length(national_id_number) > 15
       OR length(phone_number) > 200) IS NOT TRUE
