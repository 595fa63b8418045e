-- Yearly pay and leave by department and seniority level, with subtotals.
WITH assigned AS (
    SELECT s.*, coalesce(department_id, 0) AS department_id, coalesce(seniority_level_id, 0) AS seniority_level_id
    FROM salaries s LEFT JOIN (${load_hr_employees}) USING (person_id)
)
SELECT year,
       ['department_seniority', 'department', 'seniority', 'total'][1 + grouping(department_id, seniority_level_id)]
           AS level,
       department_id, seniority_level_id, count(DISTINCT person_id) AS headcount,
       sum(COLUMNS('^(gross|net|bonus|overtime)_amount'))::DECIMAL(28,2), sum(COLUMNS('_days'))::BIGINT
FROM assigned GROUP BY year, CUBE (department_id, seniority_level_id)
