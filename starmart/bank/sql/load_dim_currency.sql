-- The currencies that fit the dimension, keyed in id order.
SELECT row_number() OVER (ORDER BY currency_id) AS currency_key, *
FROM currencies
WHERE (length(code) > 100 OR length(name) > 100 OR length(country_name) > 100 OR length(short_name) > 20) IS NOT TRUE
