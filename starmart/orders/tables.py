"""The order mart's staging tables, dimensions and facts."""

from starmart.functions.time import year_month
from starmart.sources.raw import SCHEMAS
from starmart.sources.warehouse import TableSpec

_ITEM_VERSION_SCHEMA = """
    stock_item_id bigint NOT NULL, stock_item varchar(100) NOT NULL, color varchar(20) NOT NULL,
    selling_package varchar(50) NOT NULL, buying_package varchar(50) NOT NULL, brand varchar(50) NOT NULL,
    size varchar(20) NOT NULL, lead_time_days int NOT NULL, quantity_per_outer int,
    is_chiller_stock boolean NOT NULL, barcode varchar(50) NOT NULL, tax_rate decimal(18,3) NOT NULL,
    unit_price decimal(18,2) NOT NULL, recommended_retail_price decimal(18,2),
    typical_weight_per_unit decimal(18,3) NOT NULL, photo binary, valid_from timestamp_ntz NOT NULL"""

_ORDER_LINE_SCHEMA = """
    order_id bigint, order_date date, backorder_id bigint, description varchar(100), package varchar(50),
    quantity int, unit_price decimal(18,2), tax_rate decimal(18,3), total_excluding_tax decimal(18,2),
    tax_amount decimal(18,2), total_including_tax decimal(18,2), city_id bigint, customer_id bigint,
    stock_item_id bigint, salesperson_id bigint, picker_id bigint"""

# Most loads only expire current versions and replace recently modified orders, so partition to isolate those rows.
_VALID_TO_YEAR_PARTITION = "year(valid_to)"
_MODIFIED_MONTH_PARTITION = year_month("last_modified_when")

STOCK_ITEM_STAGING = TableSpec("integration/stock_item_staging", _ITEM_VERSION_SCHEMA)

ORDER_STAGING = TableSpec(
    "integration/order_staging",
    f"{_ORDER_LINE_SCHEMA}, last_modified_when timestamp_ntz",
)

ORDER_EXTRACT = TableSpec(
    "integration/order_extract",
    SCHEMAS["order_lines"].replace("order_date", "order_date_key"),
)

DIM_STOCK_ITEM = TableSpec(
    "dimension/dim_stock_item",
    f"stock_item_key bigint NOT NULL, {_ITEM_VERSION_SCHEMA}, valid_to timestamp_ntz, lineage_key bigint NOT NULL",
    surrogate_key="stock_item_key",
    period=_VALID_TO_YEAR_PARTITION,
)

# For its other dimensions, the fact table only needs a stable surrogate key for each natural key.
CITY_KEYS, CUSTOMER_KEYS, PERSON_KEYS = (
    TableSpec(
        f"dimension/{name}_keys",
        f"{name}_key bigint, {name}_id bigint",
        f"{name}_key",
        (f"{name}_id",),
    )
    for name in ("city", "customer", "person")
)

FACT_ORDER = TableSpec(
    "fact/fact_order",
    f"""{_ORDER_LINE_SCHEMA}, city_key bigint, customer_key bigint, stock_item_key bigint, salesperson_key bigint,
    picker_key bigint, last_modified_when timestamp_ntz, lineage_key bigint""",
    period=_MODIFIED_MONTH_PARTITION,
)

# These tables store the feeds as is, without validation, dimension lookups or lineage.
STOCK_ITEM_HISTORY = TableSpec(
    "dimension/stock_item_history",
    f"stock_item_key bigint, {SCHEMAS['stock_item_versions']}, valid_to timestamp_ntz",
    surrogate_key="stock_item_key",
    period=_VALID_TO_YEAR_PARTITION,
)

CURRENT_ORDERS = TableSpec(
    "fact/current_orders", ORDER_STAGING.columns, period=_MODIFIED_MONTH_PARTITION
)

_SALES_MEASURES_SCHEMA = "line_count bigint, total_quantity bigint, total_excluding_tax decimal(38,2), tax_amount decimal(38,2)"

SALES_SUMMARY = TableSpec(
    "fact/sales_summary",
    f"order_month date, stock_item_id bigint, {_SALES_MEASURES_SCHEMA}",
    period=year_month("order_month"),
)

SALES_CHANGES = TableSpec(
    "integration/sales_changes",
    f"lineage_key bigint, order_month date, stock_item_id bigint, action string, {_SALES_MEASURES_SCHEMA}",
)
