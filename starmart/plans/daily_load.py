"""Daily load of the order mart, plus the backfill and key repair jobs for late-arriving data."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.dates.dimension import add_years
from starmart.functions.time import in_window
from starmart.orders.audit import reconcile_order_lines
from starmart.orders.cutoffs import compute_cutoff
from starmart.orders.fact import (
    StagedOrders,
    merge_orders,
    register_members,
    stage_orders,
)
from starmart.orders.repairs import backfill_fact, repair_keys
from starmart.orders.stock_items import VERSION_KEY, add_late_versions, load_stock_items
from starmart.orders.summary import restate_sales, get_summary_cutoff
from starmart.orders.tables import DIM_STOCK_ITEM
from starmart.session import run_concurrently
from starmart.sources.raw import Sources
from starmart.sources.run_log import RowCounts, Run, RunLog
from starmart.sources.warehouse import Warehouse

# Load names used in the run log.
STOCK_ITEM = "StockItem"
ORDER = "Order"
STOCK_ITEM_BACKFILL = "StockItemBackfill"
ORDER_BACKFILL = "OrderBackfill"
KEY_REPAIR = "KeyRepair"


class OrderOptions(NamedTuple):
    """Order load options: whether to reject revisions that exceed text length limits and refresh the sales summary."""

    enforce_lengths: bool = False
    sales_summary: bool = False


def run_daily_load(
    sources: Sources,
    warehouse: Warehouse,
    clock: datetime,
    options: OrderOptions = OrderOptions(),
) -> None:
    """Load the dimensions and then the order fact, using a single cutoff derived from `clock`.

    After a failure, rerun with the same or a later `clock`: completed steps are skipped and the rest are retried.
    """
    load_dimensions = partial(update_dimensions, sources, warehouse, clock)
    update_orders(
        sources,
        warehouse,
        compute_cutoff(clock),
        options,
        while_staging=load_dimensions,
    )


def update_dimensions(sources: Sources, warehouse: Warehouse, clock: datetime) -> None:
    """Extend the date dimension, assign surrogate keys to new cities, customers and people, and load item versions."""
    cutoff = compute_cutoff(clock)
    run_concurrently(
        warehouse.spark,
        # Just after New Year the cutoff is still in the previous year, so the date dimension must cover both.
        lambda: add_years(warehouse, [cutoff.year, clock.year]),
        lambda: register_members(
            warehouse, sources["cities"], sources["bank_customers"], sources["people"]
        ),
        lambda: update_stock_items(sources, warehouse, cutoff),
    )


def update_stock_items(
    sources: Sources, warehouse: Warehouse, cutoff: datetime
) -> None:
    """Load the stock item dimension up to `cutoff` and log the run."""
    RunLog(warehouse).run(
        STOCK_ITEM,
        cutoff,
        partial(load_stock_items, warehouse, sources["stock_item_versions"]),
    )


def update_orders(
    sources: Sources,
    warehouse: Warehouse,
    cutoff: datetime,
    options: OrderOptions = OrderOptions(),
    while_staging: Callable[[], None] = lambda: None,
) -> None:
    """Load the order fact up to `cutoff` and log the run.

    The dimensions must be loaded up to `cutoff`, either beforehand or by the `while_staging` callback.
    A run that failed after restating the sales summary is completed first, using its original cutoff.
    """
    run_log = RunLog(warehouse)

    def stage_increment(window_end: datetime) -> StagedOrders | None:
        last_cutoff = run_log.last_cutoff(ORDER)
        if last_cutoff is None or last_cutoff < window_end:
            return stage_orders(
                warehouse,
                sources["order_lines"],
                last_cutoff,
                window_end,
                options.enforce_lengths,
            )
        return None

    def load_increment(
        staged: StagedOrders, refresh_summary: bool, run: Run
    ) -> RowCounts:
        if refresh_summary:
            restate_sales(warehouse, run, staged)
        return merge_orders(warehouse, staged, run)

    if summary_cutoff := get_summary_cutoff(warehouse):
        run_log.run(
            ORDER,
            summary_cutoff,
            partial(load_increment, stage_increment(summary_cutoff), True),
        )
    staged, _ = run_concurrently(
        warehouse.spark, partial(stage_increment, cutoff), while_staging
    )
    run_log.run(ORDER, cutoff, partial(load_increment, staged, options.sales_summary))


def run_backfill(sources: Sources, warehouse: Warehouse, clock: datetime) -> None:
    """Backfill item versions and order lines that are dated before the last cutoff but arrived after their load.

    Only rows received since the last backfill are processed. Each table's backfill is logged under a separate name,
    so the daily load's cutoffs are unaffected.
    """
    run_log = RunLog(warehouse)
    item_cutoff = run_log.last_cutoff(STOCK_ITEM)
    order_cutoff = run_log.last_cutoff(ORDER)

    def backfill_stock_items(run: Run) -> RowCounts:
        arrivals = sources["stock_item_arrivals"].filter(
            in_window("received_at", run.previous_cutoff, None)
        )
        received_versions = sources["stock_item_versions"].join(
            arrivals, VERSION_KEY, "left_semi"
        )
        return add_late_versions(warehouse, received_versions, item_cutoff, run)

    def backfill_orders(run: Run) -> RowCounts:
        since_last_run = in_window("cutoff_time", run.previous_cutoff, None)
        item_backfills = run_log.entries().filter(
            (col("table_name") == STOCK_ITEM_BACKFILL) & since_last_run
        )
        late_versions = (
            warehouse.table(DIM_STOCK_ITEM)
            .read()
            .join(item_backfills, "lineage_key", "left_semi")
        )
        eligible_lines = sources["order_lines"].filter(
            in_window("last_modified_when", None, order_cutoff)
        )
        return backfill_fact(warehouse, eligible_lines, late_versions, run)

    if item_cutoff:
        run_log.run(STOCK_ITEM_BACKFILL, compute_cutoff(clock), backfill_stock_items)
    if order_cutoff:
        run_log.run(ORDER_BACKFILL, compute_cutoff(clock), backfill_orders)


def run_key_repair(sources: Sources, warehouse: Warehouse, clock: datetime) -> None:
    """Update the order fact's foreign keys for late-arriving dimension members and unlogged late item versions.

    This scans the full item feed and all of the fact's keys, so run it occasionally rather than daily.
    """
    run_log = RunLog(warehouse)
    item_cutoff = run_log.last_cutoff(STOCK_ITEM)
    if item_cutoff is None:
        return

    def repair(run: Run) -> RowCounts:
        add_late_versions(warehouse, sources["stock_item_versions"], item_cutoff, run)
        return repair_keys(warehouse, run)

    run_log.run(KEY_REPAIR, compute_cutoff(clock), repair)


def audit_orders(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Report the load outcome of every row in the order feed, up to the fact's last cutoff."""
    return reconcile_order_lines(
        warehouse, sources["order_lines"], RunLog(warehouse).last_cutoff(ORDER)
    )
