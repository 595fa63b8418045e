-- The rows whose net is not the sum of its components.
SELECT * EXCLUDE (vacation_days, sick_leave_days),
       (net_amount - (regular_work_amount::DECIMAL(28,2) + bonus_amount + overtime_amount))::DECIMAL(28,2) AS difference
FROM salaries WHERE difference <> 0
