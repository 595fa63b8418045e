-- The calendar rows of the years `y` in a relation `years`, which the including query supplies.
WITH days AS (
    SELECT y, unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS d FROM years
)
SELECT d AS date_key, day(d)::SMALLINT AS day,
       if(day(d) // 10 = 1, 'th', coalesce(['st', 'nd', 'rd'][day(d) % 10], 'th')) AS day_suffix,
       (dayofweek(d) + 1)::SMALLINT AS weekday, dayname(d) AS week_day_name, isodow(d) > 5 AS is_weekend,
       false AS is_holiday, NULL::VARCHAR AS holiday_text,
       count(*) OVER (PARTITION BY last_day(d), isodow(d) ORDER BY d)::SMALLINT AS dow_in_month,
       dayofyear(d)::SMALLINT AS day_of_year,
       count(*) FILTER (isodow(d) = 7 OR day(d) = 1) OVER (PARTITION BY last_day(d) ORDER BY d)::SMALLINT
           AS week_of_month,
       count(*) FILTER (isodow(d) = 7 OR dayofyear(d) = 1) OVER (PARTITION BY y ORDER BY d)::SMALLINT AS week_of_year,
       weekofyear(d)::SMALLINT AS iso_week_of_year, month(d)::SMALLINT AS month, monthname(d) AS month_name,
       quarter(d)::SMALLINT AS quarter, ['First', 'Second', 'Third', 'Fourth'][quarter(d)] AS quarter_name,
       y::INTEGER AS year, strftime(d, '%m%Y') AS mmyyyy, strftime(d, '%b%Y') AS month_year,
       min(d) OVER (PARTITION BY last_day(d)) AS first_day_of_month, last_day(d) AS last_day_of_month,
       min(d) OVER (PARTITION BY y, quarter(d)) AS first_day_of_quarter,
       max(d) OVER (PARTITION BY y, quarter(d)) AS last_day_of_quarter,
       min(d) OVER (PARTITION BY y) AS first_day_of_year, max(d) OVER (PARTITION BY y) AS last_day_of_year,
       last_day(d) + 1 AS first_day_of_next_month, max(d) OVER (PARTITION BY y) + 1 AS first_day_of_next_year
FROM days
