-- The reconciled bookings of employees, added up per month, where every sum fits its column.
WITH months AS (
    SELECT employee_id, month, year, try_cast(sum(COLUMNS('(.*_amount)')) AS DECIMAL(18,2)) AS "\1",
           try_cast(sum(COLUMNS('(.*_days)')) AS SMALLINT) AS "\1", count(*) AS booking_count
    FROM salaries JOIN (${load_hr_employees}) USING (person_id)
    WHERE net_amount = regular_work_amount::DECIMAL(28,2) + bonus_amount + overtime_amount
    GROUP BY employee_id, month, year
)
SELECT row_number() OVER (ORDER BY year, employee_id, month) AS salary_id, * FROM months WHERE COLUMNS(*) IS NOT NULL
