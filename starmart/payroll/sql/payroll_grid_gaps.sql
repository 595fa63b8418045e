-- The months in a person's span that do not have exactly one salary row.
WITH booked AS (SELECT *, make_date(year, month, 1) AS due FROM salaries WHERE month BETWEEN 1 AND 12),
grid AS (
    SELECT person_id, unnest(generate_series(min(due), max(due), INTERVAL 1 MONTH))::DATE AS due
    FROM booked GROUP BY person_id
)
SELECT person_id, year(due)::SMALLINT AS year, month(due)::SMALLINT AS month,
       if(count(salary_id) = 0, 'missing', 'repeated') AS problem, count(salary_id) AS row_count,
       coalesce(sum(gross_amount), 0)::DECIMAL(28,2) AS gross_amount
FROM grid LEFT JOIN booked USING (person_id, due)
GROUP BY person_id, due HAVING count(salary_id) <> 1
