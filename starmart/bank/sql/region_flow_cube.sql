-- Flows per currency by customer region and year, with subtotals.
WITH t AS (
    SELECT currency_id, region, year(day)::INTEGER AS year, customer_id, amount
    FROM (${usable_transactions})
    JOIN bank_accounts USING (account_id) LEFT JOIN bank_customers USING (customer_id) LEFT JOIN cities USING (city_id)
)
SELECT currency_id, ['region_year', 'region', 'year', 'total'][1 + grouping(region, year)] AS level, region, year,
       count(*) AS transaction_count, count(DISTINCT customer_id) AS active_customers,
       sum(greatest(amount, 0))::DECIMAL(28,2) AS inflow_amount, sum(least(amount, 0))::DECIMAL(28,2) AS outflow_amount
FROM t GROUP BY currency_id, CUBE (region, year)
