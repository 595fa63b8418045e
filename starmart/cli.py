"""Command-line interface. Run `python -m starmart <command> --help` for details on each job."""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import ModuleType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starmart.bank import queries as bank_queries
from starmart.bank.fact import DIMENSIONS, slice_with_ids
from starmart.bank.locations import read_atm_locations
from starmart.bank.migration import compare_facts, load_legacy_fact
from starmart.dates import queries as date_queries
from starmart.dates.dimension import days_between, build_date_dimension
from starmart.orders import queries as order_queries
from starmart.orders.cutoffs import compute_cutoff
from starmart.orders.tables import ORDER_EXTRACT
from starmart.payroll import queries as payroll_queries
from starmart.plans import bank_load, daily_load, payroll_build
from starmart.plans import queries as plan_queries
from starmart.quality import queries as quality_queries
from starmart.session import build_session
from starmart.sources.extracts import land_extract
from starmart.sources.raw import Sources
from starmart.sources.warehouse import Warehouse
from starmart.streaming import ledger as ledger_streams
from starmart.streaming import orders as order_streams
from starmart.streaming.arrivals import read_source_stream


def discover_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(
    plan_queries,
    bank_queries,
    date_queries,
    order_queries,
    payroll_queries,
    quality_queries,
)

# Stream name -> (source table, job, lookup tables passed to the job after the stream).
STREAMS = {
    "clean-ledger": ("ledger", ledger_streams.ingest_ledger, ["bank_accounts"]),
    "account-snapshot": ("ledger", ledger_streams.maintain_snapshot, ["atms"]),
    "atm-hours": (
        "ledger",
        ledger_streams.maintain_atm_hours,
        ["bank_accounts", "atms"],
    ),
    "atm-sessions": ("ledger", ledger_streams.maintain_atm_sessions, ["atms"]),
    "item-history": ("stock_item_versions", order_streams.maintain_item_history, []),
    "current-orders": ("order_lines", order_streams.maintain_current_orders, []),
}


def _bank_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fully reload the bank star schema and print a load summary."""
    if args.calendar:
        calendar_df = spark.read.parquet(args.calendar)
    else:
        calendar_df = build_date_dimension(
            days_between(spark, date(args.years[0], 1, 1), date(args.years[1], 12, 31))
        )
    warehouse = Warehouse(spark, args.warehouse)
    bank_load.load_bank(Sources(spark, args.source), warehouse, calendar_df)
    bank_load.summarize_load(warehouse).show()


def _slice_fact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query the monthly fact table without running a load."""
    filters = {
        name: _parse_dimension_filter(name, value)
        for name in DIMENSIONS
        if (value := getattr(args, name))
    }
    _write_or_show(slice_with_ids(Warehouse(spark, args.warehouse), **filters), args)


def _reconcile_legacy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the legacy fact table and reconcile it against the monthly fact table."""
    sources = Sources(spark, args.source)
    warehouse = Warehouse(spark, args.warehouse).pinned()
    load_legacy_fact(
        warehouse,
        sources["ledger"],
        sources["bank_accounts"],
        read_atm_locations(sources),
    )
    _write_or_show(compare_facts(warehouse), args)


def _refresh_balances(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new ledger postings into the stored monthly balances."""
    bank_load.refresh_balances(
        Sources(spark, args.source),
        Warehouse(spark, args.warehouse),
        compute_cutoff(args.clock),
    )


def _daily_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load the date dimension, item dimension and order fact up to the cutoff for --clock."""
    options = daily_load.OrderOptions(args.enforce_lengths, args.sales_summary)
    daily_load.run_daily_load(
        Sources(spark, args.source),
        Warehouse(spark, args.warehouse),
        args.clock,
        options,
    )


def _audit_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Account for every row of the order feed as stored, superseded, quarantined or pending."""
    _write_or_show(
        daily_load.audit_orders(
            Sources(spark, args.source), Warehouse(spark, args.warehouse)
        ),
        args,
    )


def _backfill_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill late-arriving item versions and order lines that missed their daily load."""
    daily_load.run_backfill(
        Sources(spark, args.source), Warehouse(spark, args.warehouse), args.clock
    )


def _repair_keys(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load late-arriving item versions and repair the order fact's dimension keys."""
    daily_load.run_key_repair(
        Sources(spark, args.source), Warehouse(spark, args.warehouse), args.clock
    )


def _payroll_build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the payroll mart."""
    years = (
        range(args.years[0], args.years[1] + 1) if args.years else payroll_build.YEARS
    )
    payroll_build.build_payroll(
        Sources(spark, args.source), Warehouse(spark, args.warehouse), args.seed, years
    )


def _payroll_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the employee and salary tables with booked payroll data."""
    payroll_build.load_booked_payroll(
        Sources(spark, args.source), Warehouse(spark, args.warehouse)
    )


def _payroll_checks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the closing checks on the stored salaries without running a load."""
    _write_or_show(
        payroll_build.run_closing_checks(Warehouse(spark, args.warehouse)).orderBy(
            "year"
        ),
        args,
    )


def _land_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the source folder's headerless order extract in its staging table."""
    land_extract(Warehouse(spark, args.warehouse), ORDER_EXTRACT, args.source)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from Parquet files arriving in the inbox folder."""
    table, job, lookup_names = STREAMS[args.name]
    sources = Sources(spark, args.source)
    lookups = [
        read_atm_locations(sources) if name == "atms" else sources[name]
        for name in lookup_names
    ]
    writer = job(
        read_source_stream(spark, table, args.inbox, args.files_per_batch),
        *lookups,
        Warehouse(spark, args.warehouse),
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query and write its result to the warehouse as `report/<name>`."""
    Warehouse(spark, args.warehouse).report(args.name).replace(
        QUERIES[args.name](spark, args.source)
    ).show()


def _parse_dimension_filter(dimension: str, value: str) -> Column:
    """Parse an integer as a source ID, a date as a month end, and anything else as a SQL predicate on the dimension."""
    if re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        return col("date_key") == date.fromisoformat(value)
    return (
        col(f"{dimension}_id") == int(value)
        if re.fullmatch(r"-?\d+", value)
        else expr(value)
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="starmart", description="Load and query dimensional warehouses on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, has_source: bool = True, has_result: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        if has_source:
            subparser.add_argument(
                "--source", required=True, help="folder of the source tables"
            )
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the warehouse"
        )
        if has_result:
            subparser.add_argument(
                "--output",
                help="new folder for the whole result as Parquet; default show it",
            )
            subparser.add_argument(
                "--rows", type=int, default=50, help="how many rows to show"
            )
        subparser.set_defaults(run=handler)
        return subparser

    years_kwargs = {"nargs": 2, "type": int, "metavar": ("FIRST", "LAST")}
    clock_kwargs = {
        "type": datetime.fromisoformat,
        "default": datetime.now(UTC),
        "help": "the run's time in UTC; default now",
    }

    calendar_group = add_command("bank-load", _bank_load).add_mutually_exclusive_group(
        required=True
    )
    calendar_group.add_argument(
        "--calendar", help="Parquet calendar to copy, with its 28 columns in order"
    )
    calendar_group.add_argument(
        "--years", **years_kwargs, help="generate a calendar of these years instead"
    )
    add_command("refresh-balances", _refresh_balances).add_argument(
        "--clock", **clock_kwargs
    )
    add_command("reconcile-legacy", _reconcile_legacy, has_result=True)
    slice_parser = add_command(
        "slice-fact", _slice_fact, has_source=False, has_result=True
    )
    for name, spec in DIMENSIONS.items():
        literal_help = "a month's last day" if name == "date" else f"the {name}_id"
        slice_parser.add_argument(
            f"--{name}",
            help=f"{literal_help}, or a SQL condition on the columns of {spec.name}",
        )

    daily_parser = add_command("daily-load", _daily_load)
    daily_parser.add_argument("--clock", **clock_kwargs)
    daily_parser.add_argument(
        "--enforce-lengths",
        action="store_true",
        help="reject revisions with overlong text",
    )
    daily_parser.add_argument(
        "--sales-summary",
        action="store_true",
        help="keep the summary by month and item current",
    )
    add_command("audit-orders", _audit_orders, has_result=True)
    add_command("backfill-orders", _backfill_orders).add_argument(
        "--clock", **clock_kwargs
    )
    add_command("repair-keys", _repair_keys).add_argument("--clock", **clock_kwargs)
    add_command("land-orders", _land_orders)

    payroll_parser = add_command("payroll-build", _payroll_build)
    payroll_parser.add_argument(
        "--seed", type=int, required=True, help="the same seed draws the same gross pay"
    )
    payroll_parser.add_argument(
        "--years", **years_kwargs, help="the years to fill; default 2001 2020"
    )
    add_command("payroll-load", _payroll_load)
    add_command("payroll-checks", _payroll_checks, has_source=False, has_result=True)

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, like '1 minute'; default stop when caught up",
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    add_command("query", _query).add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)
