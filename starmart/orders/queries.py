"""Entry points for order jobs that read from a directory of source tables."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from starmart.orders import (
    cutoffs,
    fact,
    item_history,
    repairs,
    reports,
    revisions,
    stock_items,
)
from starmart.orders.tables import CURRENT_ORDERS
from starmart.sources.raw import Sources
from starmart.sources.warehouse import Warehouse

QUARTER_ENDS = tuple(
    date(year, month, day)
    for year in (2022, 2023, 2024)
    for month, day in ((3, 31), (6, 30), (9, 30), (12, 31))
)


def stage_stock_item_changes(
    spark: SparkSession,
    source_dir: str,
    last_cutoff: datetime | None = datetime(2024, 1, 1),
    cutoff: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Stage and return the item versions that took effect between two cutoffs."""
    feed = Sources(spark, source_dir)["stock_item_versions"]
    staged = stock_items.stage_stock_items(
        Warehouse.scratch(spark), feed, last_cutoff, cutoff
    )
    return stock_items.with_photo_size(staged)


def stage_order_changes(
    spark: SparkSession,
    source_dir: str,
    last_cutoff: datetime | None = datetime(2023, 1, 1),
    cutoff: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Stage the orders that changed between two cutoffs and return their lines with totals."""
    feed = Sources(spark, source_dir)["order_lines"]
    return fact.stage_orders(Warehouse.scratch(spark), feed, last_cutoff, cutoff).lines


def order_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every order line with the item version that was valid when the line changed."""
    sources = Sources(spark, source_dir)
    lines = sources["order_lines"].select(
        "order_id", "last_modified_when", "stock_item_id", "quantity", "unit_price"
    )
    return item_history.resolve_versions(lines, sources["stock_item_versions"])


def daily_cutoff_windows(
    spark: SparkSession, source_dir: str, daily_at: time = time(0, 3, 10, 987_000)
) -> DataFrame:
    """Count the order changes and late arrivals for each daily run."""
    return cutoffs.summarize_cutoff_windows(
        Sources(spark, source_dir)["order_lines"], daily_at
    )


def order_fact_backfill(
    spark: SparkSession, source_dir: str, daily_at: time = time(0, 5)
) -> DataFrame:
    """Simulate the result of daily order loads, then backfill late arrivals and return the repairs."""
    feed = Sources(spark, source_dir)["order_lines"]
    on_time_revisions = cutoffs.assign_revisions_to_runs(feed, daily_at).filter(
        "NOT is_missed"
    )
    orders = Warehouse.scratch(spark).table(CURRENT_ORDERS)
    orders.replace(
        revisions.with_totals(
            revisions.get_latest_revision_lines(feed, among=on_time_revisions)
        )
    )
    return repairs.backfill_lines(orders, feed)


def stock_items_as_of(
    spark: SparkSession, source_dir: str, report_dates: Sequence[date] = QUARTER_ENDS
) -> DataFrame:
    """Return a snapshot of the item catalogue as of the end of each report date."""
    return item_history.get_catalogue_as_of(
        Sources(spark, source_dir)["stock_item_versions"], report_dates
    )


def stock_item_attribute_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the attributes changed by each item version, with their old and new values."""
    return item_history.find_attribute_changes(
        Sources(spark, source_dir)["stock_item_versions"]
    )


def stock_item_price_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each item's periods of constant price and tax rate."""
    return item_history.build_price_periods(
        Sources(spark, source_dir)["stock_item_versions"]
    )


def order_revision_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the additions, removals and quantity changes in each order revision."""
    return revisions.diff_revisions(Sources(spark, source_dir)["order_lines"])


def order_lifecycle_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each order's lifecycle from entry through picking to its last change."""
    return revisions.build_order_lifecycles(Sources(spark, source_dir)["order_lines"])


def sales_by_brand_then_and_now(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate yearly sales by brand at order time and by current brand."""
    sources = Sources(spark, source_dir)
    return reports.sales_by_brand(
        sources["order_lines"], sources["stock_item_versions"]
    )


def salesperson_order_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up orders, value and tax by salesperson, year and quarter, with subtotals."""
    sources = Sources(spark, source_dir)
    return reports.salesperson_rollup(sources["order_lines"], sources["people"])


def items_ordered_together(
    spark: SparkSession, source_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return item pairs that are frequently ordered together."""
    return reports.compute_item_affinities(
        Sources(spark, source_dir)["order_lines"], min_orders
    )


def stock_item_price_response(
    spark: SparkSession, source_dir: str, min_lines: int = 10
) -> DataFrame:
    """Estimate each item's price elasticity from ordered quantities and prices charged."""
    return reports.estimate_price_elasticity(
        Sources(spark, source_dir)["order_lines"], min_lines
    )


def backorder_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace every order through its backorder chain to the original order."""
    return reports.trace_backorders(Sources(spark, source_dir)["order_lines"])
