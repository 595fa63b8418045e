-- Runs of versions with the same price and tax rate.
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY stock_item_id ORDER BY valid_from)
            - row_number() OVER (PARTITION BY stock_item_id, unit_price, tax_rate ORDER BY valid_from) AS run
    FROM (${item_versions})
),
runs AS (
    SELECT stock_item_id, unit_price, tax_rate, run, min(valid_from) AS valid_from, count(*) AS version_count
    FROM versions GROUP BY ALL
)
SELECT stock_item_id, valid_from, lead(valid_from) OVER history AS valid_to, unit_price, tax_rate, version_count,
       (unit_price::DECIMAL(28,2) - lag(unit_price) OVER history)::DECIMAL(28,2) AS price_change
FROM runs WINDOW history AS (PARTITION BY stock_item_id ORDER BY valid_from)
