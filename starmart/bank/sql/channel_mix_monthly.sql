-- Monthly outflow per currency and type of location.
SELECT currency_id, month_end AS date_key, upper(rtrim(k.name, ' ')) AS channel,
       count(*) AS outflow_transactions_quantity, sum(amount)::DECIMAL(28,2) AS outflow_amount,
       count(DISTINCT account_id) AS account_count,
       sum(amount)::DOUBLE / sum(sum(amount)) OVER (PARTITION BY currency_id, month_end)::DOUBLE AS outflow_share
FROM (${usable_transactions}) JOIN bank_accounts USING (account_id)
LEFT JOIN bank_locations USING (location_id) LEFT JOIN location_types k USING (location_type_id)
WHERE amount < 0
GROUP BY 1, 2, 3
