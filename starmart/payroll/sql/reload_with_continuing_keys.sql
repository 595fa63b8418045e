-- The staff's keys after a reload that truncates and after one that deletes.
WITH staff AS (
    SELECT *, row_number() OVER (ORDER BY person_id) AS place, count(*) OVER () AS total FROM people WHERE person_id > 1
)
SELECT unnest(['truncate', 'delete']) AS reload_mode, unnest([place, total + place]) AS employee_id,
       person_id, full_name
FROM staff
