"""Predefined data quality checks for a directory of source tables."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.conform import (
    count_violations,
    filter_rejected,
    build_schema_rules,
    with_reject_reasons,
)
from starmart.operators.integrity import (
    find_foreign_key_violations,
    find_primary_key_violations,
)
from starmart.operators.reshape import union_by_name
from starmart.orders.revisions import LINE_VALUE_EXPR
from starmart.orders.tables import ORDER_STAGING, STOCK_ITEM_STAGING
from starmart.quality.profile import (
    find_heavy_hitters,
    profile_lateness,
    profile_columns,
)
from starmart.session import run_concurrently
from starmart.sources.raw import Sources
from starmart.sources.warehouse import TableSpec, Warehouse

# Columns expected to uniquely identify a row in each table.
PRIMARY_KEYS = {
    "ledger": ["transaction_id"],
    "stock_item_versions": ["stock_item_id", "valid_from"],
    "salaries": ["person_id", "year", "month"],
    "bank_accounts": ["account_number"],
}

# Foreign key column -> parent table, for each table. Each key references its parent's first column.
FOREIGN_KEYS = {
    "ledger": {"account_id": "bank_accounts", "location_id": "bank_locations"},
    "bank_accounts": {
        "customer_id": "bank_customers",
        "currency_id": "currencies",
        "employee_id": "bank_employees",
    },
    "bank_customers": {"city_id": "cities"},
    "bank_employees": {"city_id": "cities"},
    "bank_locations": {"location_type_id": "location_types"},
    "order_lines": {
        "backorder_id": "order_lines",
        "city_id": "cities",
        "customer_id": "bank_customers",
        "stock_item_id": "stock_item_versions",
        "salesperson_id": "people",
        "picker_id": "people",
    },
    "salaries": {"person_id": "people"},
}

# Join and grouping keys that the loads use for the two fact sources.
JOIN_KEYS = {
    "ledger": ["account_id", "location_id"],
    "order_lines": ["customer_id", "stock_item_id"],
}

PROFILED_TABLES = ["ledger", "order_lines", "bank_customers"]

# The (event time, arrival time) columns of each fact source.
ARRIVAL_COLUMNS = {
    "ledger": ("transaction_date", "posted_at"),
    "order_lines": ("last_modified_when", "received_at"),
}
LATENESS_THRESHOLDS = (
    *(timedelta(minutes=n) for n in (1, 5, 60)),
    *(timedelta(days=n) for n in (1, 7, 30, 90)),
)


def conform_staging_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine change feed rows that violate the staging schemas, and count the violations by column and rule."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)

    def quarantine_and_count(df: DataFrame, spec: TableSpec) -> DataFrame:
        rules = build_schema_rules(df, spec.declared)
        return count_violations(
            warehouse.quarantine(spec).replace(
                filter_rejected(with_reject_reasons(df, rules))
            ),
            rules,
        )

    lines_with_totals = sources["order_lines"].selectExpr(
        "*", f"{LINE_VALUE_EXPR} AS total_excluding_tax"
    )
    item_violations, line_violations = run_concurrently(
        spark,
        partial(
            quarantine_and_count, sources["stock_item_versions"], STOCK_ITEM_STAGING
        ),
        partial(quarantine_and_count, lines_with_totals, ORDER_STAGING),
    )
    return _union_with_labels(
        "table_name",
        {"stock_item_versions": item_violations, "order_lines": line_violations},
    )


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate and null primary keys in the source tables."""
    sources = Sources(spark, source_dir)
    violations = {
        table: find_primary_key_violations(sources[table], key)
        for table, key in PRIMARY_KEYS.items()
    }
    return _union_with_labels("table_name", violations)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the source tables."""
    sources = Sources(spark, source_dir)

    def find_violations(table: str) -> DataFrame:
        parents = {
            column: sources[parent] for column, parent in FOREIGN_KEYS[table].items()
        }
        return find_foreign_key_violations(sources[table], parents)

    return _union_with_labels(
        "table_name", {table: find_violations(table) for table in FOREIGN_KEYS}
    )


def approx_busiest_keys(
    spark: SparkSession, source_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the hot account, location, customer and item keys in the two fact sources."""
    sources = Sources(spark, source_dir)

    def find_hot_keys(table: str) -> DataFrame:
        return _union_with_labels(
            "column_name",
            {
                key: find_heavy_hitters(sources[table], key, share)
                for key in JOIN_KEYS[table]
            },
        )

    return _union_with_labels(
        "table_name", {table: find_hot_keys(table) for table in JOIN_KEYS}
    )


def approx_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile null counts, string lengths and approximate distinct counts for every column of the large sources."""
    sources = Sources(spark, source_dir)
    return _union_with_labels(
        "table_name",
        {table: profile_columns(sources[table]) for table in PROFILED_TABLES},
    )


def late_arrival_profile(
    spark: SparkSession,
    source_dir: str,
    allowances: Sequence[timedelta] = LATENESS_THRESHOLDS,
) -> DataFrame:
    """Return the fraction of each fact source that a load would miss at each lateness threshold in `allowances`."""
    sources = Sources(spark, source_dir)
    profiles = {
        table: profile_lateness(sources[table], *cols, allowances)
        for table, cols in ARRIVAL_COLUMNS.items()
    }
    return _union_with_labels("table_name", profiles)


def _union_with_labels(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    return union_by_name(
        df.selectExpr(f"'{label}' AS {label_col}", "*")
        for label, df in dfs_by_label.items()
    )
