"""Full load of the bank mart and incremental refresh of its account balances."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from starmart.bank import dimensions
from starmart.bank.fact import DIMENSIONS, KEYED_DIMENSIONS, audit_fact, load_fact
from starmart.bank.locations import read_atm_locations
from starmart.bank.snapshot import calendar_snapshot, merge_months, monthly_turnover
from starmart.bank.tables import ACCOUNT_BALANCES, FACT_ACCOUNT_MONTHLY, FACT_LEGACY
from starmart.dates.dimension import add_years, get_loaded_years, copy_calendar
from starmart.functions.time import in_window
from starmart.operators.conform import count_reject_reasons
from starmart.operators.reshape import union_by_name
from starmart.session import materialize_as_table, run_concurrently
from starmart.sources.raw import Sources
from starmart.sources.run_log import RowCounts, Run, RunLog
from starmart.sources.warehouse import TableSpec, Warehouse

# Job name of the balance refresh in the run log.
BALANCES = "AccountBalances"


def load_dimensions(
    sources: Sources, warehouse: Warehouse, calendar: DataFrame
) -> None:
    """Overwrite the five independent dimensions concurrently."""
    run_concurrently(
        warehouse.spark,
        lambda: dimensions.load_currencies(warehouse, sources["currencies"]),
        lambda: dimensions.load_customers(
            warehouse, sources["bank_customers"], sources["cities"]
        ),
        lambda: dimensions.load_employees(
            warehouse, sources["bank_employees"], sources["cities"]
        ),
        lambda: dimensions.load_accounts(warehouse, sources["bank_accounts"]),
        lambda: copy_calendar(warehouse, calendar),
    )


def load_bank(
    sources: Sources,
    warehouse: Warehouse,
    calendar: DataFrame,
    after_dimensions: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Atomically replace the whole star schema and return the loaded fact table.

    A reload assigns new surrogate keys, so all tables are written and audited in staging. An interruption or a failed
    audit leaves the live warehouse unchanged. Any legacy fact table is discarded along with the keys it references.
    `after_dimensions` is called once the dimensions are written, to report progress or to abort the load by raising.
    The ledger accounts for most of the work and is read only after this callback, so aborting there is cheap.
    """

    def write_and_audit(staging_warehouse: Warehouse) -> None:
        load_dimensions(sources, staging_warehouse, calendar)
        # The date dimension is shared with the order mart, so preserve the years that mart has added.
        add_years(staging_warehouse, get_loaded_years(warehouse))
        after_dimensions()
        snapshot = calendar_snapshot(
            sources["ledger"], read_atm_locations(sources), calendar
        )
        audit_fact(
            staging_warehouse,
            load_fact(staging_warehouse, snapshot, sources["bank_accounts"]),
        )

    warehouse.replace_together(
        [*DIMENSIONS.values(), FACT_ACCOUNT_MONTHLY, FACT_LEGACY], write_and_audit
    )
    return warehouse.table(FACT_ACCOUNT_MONTHLY).read()


def summarize_load(warehouse: Warehouse) -> DataFrame:
    """Return the row count, quarantined row count and max surrogate key of each table in the star schema."""
    warehouse = warehouse.pinned()

    def summarize_table(spec: TableSpec) -> DataFrame:
        key_expr = f"bigint({spec.surrogate_key or 'null'}) AS key"
        df = warehouse.table(spec).read().selectExpr("true AS is_stored", key_expr)
        quarantine = warehouse.quarantine(spec)
        if quarantine.has_files:
            df = union_by_name([df, quarantine.read().selectExpr("false AS is_stored")])
        return df.selectExpr(
            f"'{spec.name}' AS table_name",
            "count_if(is_stored) AS row_count",
            "count_if(NOT is_stored) AS rejected_count",
            "max(key) AS max_key",
        )

    return union_by_name(
        map(summarize_table, [*DIMENSIONS.values(), FACT_ACCOUNT_MONTHLY])
    )


def summarize_quarantine(warehouse: Warehouse) -> DataFrame:
    """Count the rows rejected by the last full load, per table, column and rule."""
    warehouse = warehouse.pinned()
    return union_by_name(
        count_reject_reasons(warehouse.quarantine(spec).read()).selectExpr(
            f"'{spec.name}' AS table_name", "*"
        )
        for spec in [*KEYED_DIMENSIONS.values(), FACT_ACCOUNT_MONTHLY]
    )


def refresh_balances(sources: Sources, warehouse: Warehouse, cutoff: datetime) -> None:
    """Merge the ledger rows posted since the last refresh, through `cutoff`, into the balances table."""
    RunLog(warehouse).run(
        BALANCES, cutoff, lambda run: merge_postings(sources["ledger"], warehouse, run)
    )


def merge_postings(ledger: DataFrame, warehouse: Warehouse, run: Run) -> RowCounts:
    """Merge one run's postings into the balances. Duplicates share a posting time, so they fall in the same run."""
    balances = warehouse.table(ACCOUNT_BALANCES)
    # Use the cutoff in the table metadata: it is ahead of the run log if a run failed between merging and logging.
    high_watermark = (
        datetime.fromisoformat(balances.notes["cutoff"])
        if "cutoff" in balances.notes
        else None
    )
    postings = ledger.filter(in_window("posted_at", high_watermark, run.cutoff))
    monthly_totals = materialize_as_table(monthly_turnover(postings).fillna({"net": 0}))
    merge_months(
        balances,
        monthly_totals,
        run.lineage_key,
        cutoff=max(run.cutoff, high_watermark or run.cutoff).isoformat(),
    )
    return RowCounts(
        *run_concurrently(warehouse.spark, monthly_totals.count, balances.read().count)
    )
