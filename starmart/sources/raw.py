"""The raw source tables and their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ledger": """
        transaction_id bigint, account_id bigint, transaction_date timestamp_ntz, amount decimal(18,2),
        location_id bigint, posted_at timestamp_ntz""",
    "bank_accounts": """
        account_id bigint, account_number string, allowed_overdraft decimal(18,2), customer_id bigint,
        currency_id bigint, employee_id bigint""",
    "bank_customers": """
        customer_id bigint, first_name string, last_name string, gender string, national_id_number string,
        date_of_birth date, region_name string, phone_number string, is_active boolean, city_id bigint""",
    "bank_employees": """
        employee_id bigint, first_name string, last_name string, national_id_number string, job_title string,
        date_of_birth date, marital_status string, gender string, hire_date date, city_id bigint""",
    "bank_locations": "location_id bigint, location_type_id bigint, name string",
    "location_types": "location_type_id bigint, name string",
    "cities": "city_id bigint, name string, region string, population int",
    "currencies": "currency_id bigint, code string, name string, short_name string, country_name string",
    "exchange_rates": "currency_id bigint, rate_date date, rate decimal(18,6)",
    "stock_item_arrivals": "stock_item_id bigint, valid_from timestamp_ntz, received_at timestamp_ntz",
    "stock_item_versions": """
        stock_item_id bigint, stock_item string, color string, selling_package string, buying_package string,
        brand string, size string, lead_time_days int, quantity_per_outer int, is_chiller_stock boolean,
        barcode string, tax_rate decimal(18,3), unit_price decimal(18,2),
        recommended_retail_price decimal(18,2), typical_weight_per_unit decimal(18,3), photo binary,
        valid_from timestamp_ntz""",
    "order_lines": """
        order_id bigint, order_date date, backorder_id bigint, description string, package string,
        quantity int, unit_price decimal(18,2), tax_rate decimal(18,3), city_id bigint, customer_id bigint,
        stock_item_id bigint, salesperson_id bigint, picker_id bigint, last_modified_when timestamp_ntz,
        received_at timestamp_ntz""",
    "people": "person_id bigint, full_name string",
    "salaries": """
        salary_id bigint, person_id bigint, month smallint, year smallint, gross_amount decimal(18,2),
        net_amount decimal(18,2), regular_work_amount decimal(18,2), bonus_amount decimal(18,2),
        overtime_amount decimal(18,2), vacation_days smallint, sick_leave_days smallint""",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}


@dataclass(frozen=True)
class Sources:
    """Reader for a directory of raw tables stored as `<name>.parquet`, accessed by name: `sources["ledger"]`.

    `given` optionally maps table names to DataFrames that override the stored tables.
    """

    spark: SparkSession
    folder: str
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
