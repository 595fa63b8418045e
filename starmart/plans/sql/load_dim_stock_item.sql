-- The item dimension after loads at the start of 2023, 2024 and 2025.
SELECT row_number() OVER (ORDER BY valid_from, stock_item_id) AS stock_item_key, *,
       lead(valid_from) OVER (PARTITION BY stock_item_id ORDER BY valid_from) AS valid_to,
       greatest(1, year(valid_from - INTERVAL 1 MICROSECOND) - 2021) AS lineage_key
FROM (${item_versions})
WHERE valid_from <= TIMESTAMP '2025-01-01'
  AND length(stock_item) <= 100 AND length(color) <= 20 AND length(size) <= 20 AND length(brand) <= 50
  AND length(selling_package) <= 50 AND length(buying_package) <= 50 AND length(barcode) <= 50
  AND lead_time_days IS NOT NULL AND is_chiller_stock IS NOT NULL AND tax_rate IS NOT NULL
  AND unit_price IS NOT NULL AND typical_weight_per_unit IS NOT NULL
