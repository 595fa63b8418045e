-- The ten customers who withdrew most per currency and year.
WITH totals AS (
    SELECT currency_id, year(day)::INTEGER AS year, customer_id, first_name, last_name,
           count(*) AS withdrawal_count, sum(amount)::DECIMAL(28,2) AS outflow_amount_atm
    FROM (${usable_transactions}) JOIN bank_accounts USING (account_id) JOIN bank_customers USING (customer_id)
    WHERE is_atm AND amount < 0 GROUP BY ALL
)
SELECT currency_id, year,
       row_number() OVER (PARTITION BY currency_id, year ORDER BY outflow_amount_atm, customer_id)::INTEGER AS place,
       * EXCLUDE (currency_id, year)
FROM totals QUALIFY place <= 10
