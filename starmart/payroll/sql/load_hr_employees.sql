-- The people who fit the employee table, with their three assignments.
WITH named AS (
    SELECT person_id, string_split(full_name, ' ') AS words,
           if(len(words) > 1, words[1], '') AS first_name,
           rtrim(if(len(words) > 1, array_to_string(words[2:], ' '), full_name), ' ') AS last_name
    FROM people WHERE person_id > 1
)
SELECT row_number() OVER (ORDER BY person_id) AS employee_id, person_id, first_name, last_name,
       ntile(190) OVER (ORDER BY upper(first_name), person_id) AS location_id,
       ntile(10) OVER (ORDER BY person_id) AS seniority_level_id,
       ntile(10) OVER (ORDER BY upper(last_name), person_id) AS department_id
FROM named WHERE length(first_name) <= 100 AND length(last_name) <= 100
