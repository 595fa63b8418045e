"""Trial runs of the load plans: each loads a scratch warehouse from a source directory and queries the result."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starmart.bank.fact import roll_up_fact, slice_fact, slice_with_ids
from starmart.bank.locations import read_atm_locations
from starmart.bank.migration import compare_facts, load_legacy_fact
from starmart.bank.queries import FIRST_DAY, LAST_DAY
from starmart.bank.tables import ACCOUNT_BALANCES
from starmart.dates.dimension import days_between, build_date_dimension
from starmart.functions.time import in_window, on_or_before
from starmart.orders.cutoffs import ALLOWED_LATENESS
from starmart.orders.fact import merge_orders, register_members, stage_orders
from starmart.orders.stock_items import (
    load_stock_items,
    filter_received_by,
    with_photo_size,
)
from starmart.orders.tables import DIM_STOCK_ITEM, FACT_ORDER, SALES_CHANGES
from starmart.plans.bank_load import (
    load_bank,
    summarize_load,
    summarize_quarantine,
    refresh_balances,
)
from starmart.plans.daily_load import (
    KEY_REPAIR,
    ORDER,
    STOCK_ITEM,
    OrderOptions,
    audit_orders,
    run_backfill,
    run_daily_load,
    run_key_repair,
    update_dimensions,
    update_orders,
    update_stock_items,
)
from starmart.plans.payroll_build import (
    build_payroll,
    run_closing_checks,
    load_booked_payroll,
)
from starmart.session import run_concurrently
from starmart.sources.raw import Sources
from starmart.sources.run_log import Run, RunLog
from starmart.sources.warehouse import Warehouse

YEARLY_CUTOFFS = (datetime(2023, 1, 1), datetime(2024, 1, 1), datetime(2025, 1, 1))
DAILY_RUN_TIMES = tuple(
    datetime(*day, 0, 3, 10, 987_000)
    for day in ((2024, 7, 1), (2024, 12, 31), (2025, 1, 1))
)
SPARSE_RUN_TIMES = tuple(
    datetime(*day, 0, 3, 10, 987_000)
    for day in ((2022, 7, 1), (2023, 7, 1), (2025, 1, 1))
)


class _SimulatedFailure(Exception):
    """Raised to interrupt a load deliberately."""


def load_fact_account_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full load of the bank mart and return the monthly account fact with its surrogate keys."""
    return load_bank(
        Sources(spark, source_dir),
        Warehouse.scratch(spark),
        _build_bank_calendar(spark),
    )


def fact_slice_customer_currency(
    spark: SparkSession, source_dir: str, customer_key: int = 1, currency_key: int = 1
) -> DataFrame:
    """Return the stored monthly fact filtered to one customer and currency."""
    warehouse = Warehouse.scratch(spark)
    load_bank(Sources(spark, source_dir), warehouse, _build_bank_calendar(spark))
    return slice_fact(warehouse, customer=customer_key, currency=currency_key)


def fact_rollup_by_dimension(
    spark: SparkSession,
    source_dir: str,
    period: str = "quarter",
    by: Sequence[str] = ("employee",),
) -> DataFrame:
    """Roll up the stored monthly fact to `period`, grouped by currency and the dimensions in `by`."""
    return roll_up_fact(
        load_fact_account_monthly(spark, source_dir), period, by, LAST_DAY
    )


def bank_quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the reject reasons from a full load of the bank mart, to show what to fix at the source."""
    warehouse = Warehouse.scratch(spark)
    load_bank(Sources(spark, source_dir), warehouse, _build_bank_calendar(spark))
    return summarize_quarantine(warehouse)


def bank_initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate a bank load that fails after the dimensions step, rerun it and summarize the resulting mart."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    calendar = _build_bank_calendar(spark)
    _fail_after_dimensions(sources, warehouse, calendar)
    load_bank(sources, warehouse, calendar)
    return summarize_load(warehouse)


def bank_warehouse_switchover(
    spark: SparkSession,
    source_dir: str,
    earlier_calendar: tuple[date, date] = (date(2022, 1, 16), date(2024, 6, 15)),
) -> DataFrame:
    """Return what readers see when a reload fails after the dimensions (`stopped`) and once it succeeds (`reloaded`).

    The warehouse is first loaded as of the last day of `earlier_calendar`, so the reload changes its surrogate keys.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    calendar = _build_bank_calendar(spark)
    ledger = sources["ledger"].filter(on_or_before("posted_at", earlier_calendar[1]))
    accounts = sources["bank_accounts"].join(
        ledger.select("account_id").distinct(), "account_id", "left_semi"
    )
    customers = sources["bank_customers"].join(
        accounts.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    snapshot = Sources(
        spark,
        source_dir,
        {"ledger": ledger, "bank_accounts": accounts, "bank_customers": customers},
    )
    load_bank(
        snapshot,
        warehouse,
        build_date_dimension(days_between(spark, *earlier_calendar)),
    )

    _fail_after_dimensions(sources, warehouse, calendar)
    after_failure_df = slice_with_ids(warehouse).selectExpr("'stopped' AS stage", "*")
    load_bank(sources, warehouse, calendar)
    return after_failure_df.union(
        slice_with_ids(warehouse).selectExpr("'reloaded' AS stage", "*")
    )


def legacy_fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the current and legacy monthly facts and reconcile them by key."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    load_bank(sources, warehouse, _build_bank_calendar(spark))
    load_legacy_fact(
        warehouse,
        sources["ledger"],
        sources["bank_accounts"],
        read_atm_locations(sources),
    )
    return compare_facts(warehouse)


def snapshot_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    cutoffs: Sequence[datetime] = (datetime(2024, 7, 1), datetime(2024, 12, 1)),
) -> DataFrame:
    """Return the stored monthly balances after a refresh at each cutoff and a final one for the remaining postings."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    max_posted_at = sources["ledger"].agg(F.max("posted_at")).first()[0]
    for cutoff in filter(None, [*cutoffs, max_posted_at]):
        refresh_balances(sources, warehouse, cutoff)
    return warehouse.table(ACCOUNT_BALANCES).read().drop("next_date_key")


def load_dim_stock_item(
    spark: SparkSession, source_dir: str, cutoffs: Sequence[datetime] = YEARLY_CUTOFFS
) -> DataFrame:
    """Return the SCD Type 2 stock item dimension after an incremental load at each cutoff."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    for cutoff in cutoffs:
        update_stock_items(sources, warehouse, cutoff)
    return with_photo_size(warehouse.table(DIM_STOCK_ITEM).read())


def load_fact_order(
    spark: SparkSession, source_dir: str, cutoffs: Sequence[datetime] = YEARLY_CUTOFFS
) -> DataFrame:
    """Return the order fact after an incremental load at each cutoff, using preloaded dimensions."""
    return (
        _build_order_mart(Sources(spark, source_dir), cutoffs).table(FACT_ORDER).read()
    )


def order_load_audit(
    spark: SparkSession, source_dir: str, cutoffs: Sequence[datetime] = YEARLY_CUTOFFS
) -> DataFrame:
    """Report the load outcome of every row in the order feed, with the staging table's text length limits enforced."""
    sources = Sources(spark, source_dir)
    return audit_orders(
        sources, _build_order_mart(sources, cutoffs, OrderOptions(enforce_lengths=True))
    )


def sales_summary_refresh(
    spark: SparkSession, source_dir: str, cutoffs: Sequence[datetime] = YEARLY_CUTOFFS
) -> DataFrame:
    """Return the changes each order load made to the stored summary of sales by month and item."""
    warehouse = _build_order_mart(
        Sources(spark, source_dir), cutoffs, OrderOptions(sales_summary=True)
    )
    return warehouse.table(SALES_CHANGES).read()


def daily_load(
    spark: SparkSession, source_dir: str, clocks: Sequence[datetime] = DAILY_RUN_TIMES
) -> DataFrame:
    """Run the daily load at each time in `clocks` and return the run log."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    for clock in clocks:
        run_daily_load(sources, warehouse, clock)
    return RunLog(warehouse).entries()


def daily_load_with_backfill(
    spark: SparkSession, source_dir: str, clocks: Sequence[datetime] = SPARSE_RUN_TIMES
) -> DataFrame:
    """Run each daily load on only the rows received by its run time, backfill the rest and return the order fact."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    for clock in clocks:
        received_tables = {
            "order_lines": sources["order_lines"].filter(
                in_window("received_at", None, clock)
            ),
            "stock_item_versions": filter_received_by(
                sources["stock_item_versions"], sources["stock_item_arrivals"], clock
            ),
        }
        run_daily_load(Sources(spark, source_dir, received_tables), warehouse, clock)
    run_backfill(sources, warehouse, max(clocks))
    return warehouse.table(FACT_ORDER).read()


def daily_load_restart(
    spark: SparkSession,
    source_dir: str,
    cutoffs: tuple[datetime, datetime, datetime] = YEARLY_CUTOFFS,
) -> DataFrame:
    """Simulate failure recovery: run three daily loads, interrupt and restart two, and return the resulting orders.

    The second fails after merging its orders but before logging completion. The third fails between the dimension
    and fact loads, and is also replayed after it succeeds. Each order includes the cutoff of the run that wrote it.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    first_run_time, second_run_time, third_run_time = (
        cutoff + ALLOWED_LATENESS for cutoff in cutoffs
    )
    run_daily_load(sources, warehouse, first_run_time)

    update_dimensions(sources, warehouse, second_run_time)
    staged = stage_orders(warehouse, sources["order_lines"], cutoffs[0], cutoffs[1])
    merge_orders(warehouse, staged, RunLog(warehouse).begin(ORDER, cutoffs[1]))
    run_daily_load(sources, warehouse, second_run_time)

    update_dimensions(sources, warehouse, third_run_time)
    run_daily_load(sources, warehouse, third_run_time)
    run_daily_load(sources, warehouse, third_run_time)

    return (
        warehouse.table(FACT_ORDER)
        .read()
        .groupBy("order_id", "last_modified_when", "lineage_key")
        .agg(
            expr("count(*) AS line_count"),
            expr("nvl(sum(quantity), 0) AS total_quantity"),
        )
        .join(RunLog(warehouse).entries(), "lineage_key", "left")
        .select(
            "order_id",
            "last_modified_when",
            "line_count",
            "total_quantity",
            "cutoff_time",
        )
    )


def order_key_repair(
    spark: SparkSession,
    source_dir: str,
    dimensions_through: datetime = datetime(2024, 1, 1),
    cutoff: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Load orders against a stale stock item dimension and return the order lines that a key repair rewrites."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    update_dimensions(sources, warehouse, dimensions_through + ALLOWED_LATENESS)
    update_orders(sources, warehouse, cutoff)
    update_stock_items(sources, warehouse, cutoff)
    run_key_repair(sources, warehouse, cutoff + ALLOWED_LATENESS)

    fact = warehouse.table(FACT_ORDER).read()
    repair_runs = RunLog(warehouse).entries().filter(col("table_name") == KEY_REPAIR)
    return fact.join(repair_runs, "lineage_key", "left_semi").drop("lineage_key")


def payroll_mart_build(
    spark: SparkSession, source_dir: str, seed: int = 42
) -> DataFrame:
    """Build the payroll mart and return the salary table."""
    return build_payroll(Sources(spark, source_dir), Warehouse.scratch(spark), seed)


def payroll_mart_checks(
    spark: SparkSession, source_dir: str, seed: int = 42
) -> DataFrame:
    """Build the payroll mart and return its closing checks by year."""
    warehouse = Warehouse.scratch(spark)
    build_payroll(Sources(spark, source_dir), warehouse, seed)
    return run_closing_checks(warehouse)


def load_hr_salaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the booked payroll and return the salary table, netted per employee and month."""
    return load_booked_payroll(Sources(spark, source_dir), Warehouse.scratch(spark))


def _build_order_mart(
    sources: Sources,
    cutoffs: Sequence[datetime],
    options: OrderOptions = OrderOptions(),
) -> Warehouse:
    """Build a scratch warehouse by loading the dimensions once and then running an order load at each cutoff."""
    warehouse = Warehouse.scratch(sources.spark)
    run_concurrently(
        sources.spark,
        lambda: register_members(
            warehouse, sources["cities"], sources["bank_customers"], sources["people"]
        ),
        lambda: load_stock_items(
            warehouse,
            sources["stock_item_versions"],
            Run(0, STOCK_ITEM, None, max(cutoffs)),
        ),
    )
    for cutoff in cutoffs:
        update_orders(sources, warehouse, cutoff, options)
    return warehouse


def _fail_after_dimensions(
    sources: Sources, warehouse: Warehouse, calendar: DataFrame
) -> None:
    def inject_failure() -> None:
        raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        load_bank(sources, warehouse, calendar, after_dimensions=inject_failure)


def _build_bank_calendar(spark: SparkSession) -> DataFrame:
    return build_date_dimension(days_between(spark, FIRST_DAY, LAST_DAY))
