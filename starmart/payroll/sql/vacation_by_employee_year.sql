-- Vacation days per person and year, largest first.
SELECT *, row_number() OVER (ORDER BY vacation_days DESC, person_id, year) AS report_position
FROM (SELECT person_id, year, sum(vacation_days)::BIGINT AS vacation_days FROM salaries GROUP BY ALL)
