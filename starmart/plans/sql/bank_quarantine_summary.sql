-- The rules that the rows offered to the bank's four keyed dimensions and to its fact break.
WITH located AS (SELECT * RENAME (name AS city_name) FROM cities),
cells AS (
    SELECT 'dim_currency' AS table_name, *
    FROM (SELECT currency_id::VARCHAR AS id, COLUMNS(*)::VARCHAR FROM currencies)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL SELECT 'dim_customer', *
    FROM (SELECT customer_id::VARCHAR AS id, COLUMNS(*)::VARCHAR FROM bank_customers LEFT JOIN located USING (city_id))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL SELECT 'dim_employee', *
    FROM (SELECT employee_id::VARCHAR AS id, COLUMNS(*)::VARCHAR FROM bank_employees JOIN located USING (city_id))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL SELECT 'dim_account', account_id::VARCHAR, 'account_number', account_number FROM bank_accounts
    UNION ALL SELECT 'fact_account_monthly', *
    FROM (SELECT account_id || ' ' || date_key AS id, COLUMNS(*)::VARCHAR FROM (${fact_candidates}))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
),
checked AS (
    SELECT *,
           CASE WHEN column_name IN ('gender', 'marital_status') THEN 1
                WHEN column_name = 'national_id_number' THEN if(table_name = 'dim_customer', 15, 50)
                WHEN column_name IN ('short_name', 'account_number') THEN 20
                WHEN column_name IN ('job_title', 'city_name', 'region') THEN 50
                WHEN column_name = 'phone_number' THEN 200 ELSE 100 END AS max_length,
           CASE WHEN cell IS NULL AND (ends_with(column_name, '_key')
                     OR column_name IN ('first_name', 'last_name', 'is_active', 'city_name', 'region')) THEN 'missing'
                WHEN length(cell) > max_length THEN 'too_long'
                WHEN regexp_matches(column_name, 'amount|balance') AND length(ltrim(cell, '-')) > 19 THEN 'overflow'
           END AS rule
    FROM cells
),
broken AS (SELECT *, count(*) OVER (PARTITION BY table_name, id) AS reasons FROM checked WHERE rule IS NOT NULL)
SELECT table_name, column_name, rule, count(*) AS rejected_count, count(*) FILTER (reasons = 1) AS sole_reason_count
FROM broken GROUP BY ALL
