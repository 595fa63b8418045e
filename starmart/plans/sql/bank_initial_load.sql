-- What each table of the bank mart holds after a full load.
SELECT table_name, row_count, offered - row_count AS rejected_count,
       if(table_name = 'dim_date', NULL, nullif(row_count, 0)) AS max_key
FROM (
    SELECT 'dim_currency', count(*), (SELECT count(*) FROM currencies) FROM (${load_dim_currency})
    UNION ALL SELECT 'dim_customer', count(*), (SELECT count(*) FROM bank_customers) FROM (${load_dim_customer})
    UNION ALL SELECT 'dim_employee', count(*), (SELECT count(*) FROM bank_employees JOIN cities USING (city_id))
              FROM (${load_dim_employee})
    UNION ALL SELECT 'dim_account', count(*), (SELECT count(*) FROM bank_accounts) FROM (${load_dim_account})
    UNION ALL SELECT 'dim_date', DATE '2025-01-01' - DATE '2022-01-01' AS days, days
    UNION ALL SELECT 'fact_account_monthly', count(*) FILTER (fits), count(*) FROM (${fact_candidates})
) counts (table_name, row_count, offered)
