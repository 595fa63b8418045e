-- The employees with a known city that fit the dimension, keyed in id order.
SELECT row_number() OVER (ORDER BY employee_id) AS employee_key, e.* EXCLUDE (city_id),
       name AS city_name, region, population
FROM bank_employees e JOIN cities USING (city_id)
WHERE length(first_name) <= 100 AND length(last_name) <= 100 AND length(name) <= 50 AND length(region) <= 50
  AND (length(national_id_number) > 50 OR length(job_title) > 50 OR length(marital_status) > 1
       OR length(gender) > 1) IS NOT TRUE
