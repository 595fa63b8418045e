-- The customers that shared identity numbers and phones connect.
WITH RECURSIVE numbers AS (
    SELECT customer_id, unnest(['id', 'phone']) AS kind,
           regexp_replace(unnest([national_id_number, phone_number]), '[^0-9]', '', 'g') AS digits
    FROM bank_customers
),
links AS (
    SELECT a.customer_id AS source, b.customer_id AS target
    FROM numbers a JOIN numbers b USING (kind, digits) WHERE digits <> ''
),
reached AS (
    SELECT customer_id, customer_id AS origin FROM bank_customers
    WHERE customer_id NOT IN (SELECT source FROM links WHERE target < source)
    UNION
    SELECT target, origin FROM reached JOIN links ON source = customer_id
),
members AS (
    SELECT customer_id, min(origin) AS group_id, count(DISTINCT account_id) AS accounts
    FROM reached LEFT JOIN bank_accounts USING (customer_id) GROUP BY ALL
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       sum(accounts) OVER (PARTITION BY group_id)::BIGINT AS group_accounts
FROM members
