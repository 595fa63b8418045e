-- Leave after the vacation and sick leave rules.
SELECT salary_id, person_id, month, year,
       (if(month IN (7, 12), 10, vacation_days)
           + CASE (person_id + month + year) % 5 WHEN 1 THEN person_id % 2 WHEN 2 THEN person_id % 3 ELSE 0 END
       )::INTEGER AS vacation_days,
       if((person_id + month + year) % 5 = 2, person_id % 8, sick_leave_days)::INTEGER AS sick_leave_days
FROM salaries
