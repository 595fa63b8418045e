-- The fact rows of the first customer in the first currency.
SELECT * FROM (${load_fact_account_monthly}) WHERE customer_key = 1 AND currency_key = 1
