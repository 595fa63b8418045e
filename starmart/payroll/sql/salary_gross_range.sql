-- The range of booked gross pay.
SELECT min(gross_amount) AS min_gross, max(gross_amount) AS max_gross, count(*) AS row_count,
       count(*) FILTER (gross_amount < 30000 OR gross_amount > 60000) AS outside_count
FROM salaries
