-- Each item's latest version at the quarter ends of 2022 to 2024.
WITH dates AS (
    SELECT last_day(unnest(generate_series(DATE '2022-03-01', DATE '2024-12-01', INTERVAL 3 MONTH))) AS as_of_date
)
SELECT as_of_date, stock_item_id, count(*) OVER known AS version_number,
       valid_from, stock_item, brand, unit_price, tax_rate
FROM dates JOIN (${item_versions}) ON valid_from::DATE <= as_of_date
WINDOW known AS (PARTITION BY as_of_date, stock_item_id)
QUALIFY valid_from = max(valid_from) OVER known
