-- The attributes that differ from the item's version before.
WITH attributes AS (
    FROM (SELECT stock_item_id, valid_from, COLUMNS(* EXCLUDE (stock_item_id, valid_from))::VARCHAR
          FROM (${item_versions}))
    UNPIVOT INCLUDE NULLS (new_value FOR attribute IN (
        stock_item, color, selling_package, buying_package, brand, size, barcode, lead_time_days, tax_rate,
        unit_price, recommended_retail_price))
)
SELECT stock_item_id, valid_from, attribute, lag(new_value) OVER history AS old_value, new_value
FROM attributes WINDOW history AS (PARTITION BY stock_item_id, attribute ORDER BY valid_from)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
