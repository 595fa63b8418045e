-- Yearly gross against the year before and against everyone's.
WITH years AS (
    SELECT person_id, year, sum(gross_amount)::DECIMAL(28,2) AS gross_amount,
           count(DISTINCT month) FILTER (month BETWEEN 1 AND 12)::INTEGER AS months_paid
    FROM salaries GROUP BY ALL
)
SELECT y.*, p.gross_amount AS previous_gross,
       if(p.gross_amount > 0, (y.gross_amount - p.gross_amount)::DOUBLE / p.gross_amount::DOUBLE, NULL) AS growth,
       cume_dist() OVER (PARTITION BY y.year ORDER BY y.gross_amount) AS pay_percentile
FROM years y LEFT JOIN years p ON p.person_id = y.person_id AND p.year = y.year - 1
