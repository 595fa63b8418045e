-- Each transaction with an account and a date, once.
SELECT DISTINCT *,
       transaction_date::DATE AS day,
       last_day(transaction_date) AS month_end,
       coalesce(location_id IN (${atm_locations}), false) AS is_atm
FROM ledger
WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
