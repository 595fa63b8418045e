from dataclasses import dataclass
from datetime import date
from decimal import Decimal as D
from unittest.mock import Mock

import pytest

from starmart.cli import main
from starmart.dates.dimension import DIM_DATE
from starmart.operators.integrity import IntegrityError
from starmart.orders.cutoffs import compute_cutoff
from starmart.orders.repairs import find_missed_revisions
from starmart.orders.revisions import with_totals
from starmart.orders.tables import (
    DIM_STOCK_ITEM,
    FACT_ORDER,
    SALES_CHANGES,
    SALES_SUMMARY,
)
from starmart.plans.daily_load import (
    ORDER,
    STOCK_ITEM,
    OrderOptions,
    audit_orders,
    run_daily_load,
    update_orders,
)
from starmart.sources.raw import Sources
from starmart.sources.run_log import RUN_LOG, RowCounts, RunLog
from starmart.sources.warehouse import Warehouse
from tests.support import (
    parse_ts,
    get_executed_plan,
    make_df,
    collect_sorted,
    write_sources,
)

PHOTO = bytes(range(256))


def version(valid_from: str, color: str | None = "Red") -> tuple:
    attributes = (
        "Hinge",
        color,
        "Box",
        "Box",
        "Acme",
        "S",
        1,
        None,
        False,
        "001",
        D(10),
        D(2),
        None,
        D(1),
        PHOTO,
    )
    return (7, *attributes, parse_ts(valid_from))


def make_order_line(
    order_id: int | None, modified_at: str | None, received: str | None = None
) -> dict:
    return {
        "order_id": order_id,
        "order_date": date(2019, 12, 30),
        "stock_item_id": 7,
        "salesperson_id": 30,
        "picker_id": 99,
        "last_modified_when": modified_at and parse_ts(modified_at),
        "received_at": parse_ts(received or modified_at),
    }


VERSIONS = [
    version("2020-01-01"),
    version("2020-02-10"),
    version("2020-02-15", color=None),
    version("2020-02-20"),
]
PEOPLE = [(30, "Ana Lee"), (20, "Bo Ek")]
FEBRUARY = parse_ts("2020-02-01 00:05")
MARCH = parse_ts("2020-03-01 00:05")


@dataclass(frozen=True)
class FailingWarehouse(Warehouse):
    """Warehouse that raises ConnectionError when writing the run log entry for the `unloggable` table."""

    unloggable: str

    def table(self, spec):
        table = super().table(spec)
        if spec == RUN_LOG and self.unloggable in table.notes.get("reserved_keys", {}):
            table.append = Mock(side_effect=ConnectionError)
        return table


@pytest.fixture
def command(warehouse, tmp_path):
    """Return a helper that runs a CLI job against a snapshot of the source tables at the given clock time."""

    def run(name: str, clock: str, **tables: list) -> None:
        source_dir = write_sources(tmp_path / clock, **tables)
        main(
            [
                name,
                "--source",
                source_dir,
                "--warehouse",
                warehouse.root,
                "--clock",
                clock,
            ]
        )

    return run


def test_cutoff_is_clock_minus_five_minutes_truncated_to_seconds():
    assert compute_cutoff(parse_ts("2021-01-01 00:03:10.987")) == parse_ts(
        "2020-12-31 23:58:10"
    )
    assert compute_cutoff(parse_ts("2021-01-01 02:05:00+02:00")) == parse_ts(
        "2021-01-01"
    )


def test_totals_are_rounded_once_and_overflow_to_null(spark):
    lines = [
        (1, D("0.05"), D(10), D("0.05"), D("0.01"), D("0.06")),
        (-1, D("0.05"), D(10), D("-0.05"), D("-0.01"), D("-0.06")),
        (1, D("0.01"), D("49.999"), D("0.01"), 0, D("0.01")),
        (2, D("9e15"), D(0), None, None, None),
        (1, D("9e15"), D(20), D("9e15"), D("1.8e15"), None),
    ]
    totals = with_totals(
        make_df(
            spark,
            "quantity int, unit_price decimal(18,2), tax_rate decimal(18,3)",
            lines,
        )
    )
    assert totals.collect() == lines


def test_interrupted_run_keeps_lineage_key_while_other_tables_load(warehouse):
    run_log = RunLog(warehouse)
    run_log.begin(STOCK_ITEM, FEBRUARY)
    for table, cutoff in [
        (ORDER, FEBRUARY),
        (STOCK_ITEM, MARCH),
        (STOCK_ITEM, FEBRUARY),
        (ORDER, MARCH),
    ]:
        run_log.run(table, cutoff, lambda run: RowCounts(0, 0))
    assert collect_sorted(run_log.entries().drop("staged_rows", "table_rows")) == [
        (1, STOCK_ITEM, None, MARCH),
        (2, ORDER, None, FEBRUARY),
        (3, ORDER, FEBRUARY, MARCH),
    ]


def test_retry_after_run_log_failure_does_not_lose_or_duplicate_rows(
    spark, warehouse, tmp_path
):
    lines = [
        make_order_line(1, "2019-12-30"),
        *[make_order_line(2, "2020-01-20")] * 3,
        make_order_line(3, "2020-02-01"),
        *[make_order_line(2, "2020-02-10")] * 2,
        make_order_line(None, "2020-02-11"),
        make_order_line(4, None, received="2020-02-12"),
        make_order_line(5, "2020-03-01"),
        make_order_line(6, "2020-03-01 00:00:00.000001"),
    ]
    source_dir = write_sources(
        tmp_path, order_lines=lines, stock_item_versions=VERSIONS * 2, people=PEOPLE
    )
    sources = Sources(spark, source_dir)
    run_daily_load(sources, warehouse, FEBRUARY)

    for table, clock in [(STOCK_ITEM, parse_ts("2020-02-16")), (ORDER, MARCH)]:
        with pytest.raises(ConnectionError):
            run_daily_load(
                sources,
                FailingWarehouse(spark, warehouse.root, unloggable=table),
                clock,
            )
        assert RunLog(warehouse).last_cutoff(table) == parse_ts("2020-02-01")
    run_daily_load(sources, warehouse, MARCH)
    files_before_rerun = warehouse.table(FACT_ORDER).read().inputFiles()
    run_daily_load(sources, warehouse, MARCH)

    dimension, fact = (
        warehouse.table(spec).read() for spec in (DIM_STOCK_ITEM, FACT_ORDER)
    )
    assert fact.inputFiles() == files_before_rerun
    assert collect_sorted(
        dimension, "stock_item_key", "valid_from", "valid_to", "lineage_key", "photo"
    ) == [
        (1, parse_ts("2020-01-01"), parse_ts("2020-02-10"), 1, PHOTO),
        (2, parse_ts("2020-02-10"), parse_ts("2020-02-20"), 3, PHOTO),
        (3, parse_ts("2020-02-20"), None, 3, PHOTO),
    ]
    assert collect_sorted(
        fact,
        "order_id",
        "stock_item_key",
        "salesperson_key",
        "picker_key",
        "lineage_key",
    ) == [
        (1, 0, 2, 0, 2),
        *[(2, 2, 2, 0, 4)] * 2,
        (3, 1, 2, 0, 2),
        (5, 3, 2, 0, 4),
    ]
    assert collect_sorted(RunLog(warehouse).entries()) == [
        (1, STOCK_ITEM, None, parse_ts("2020-02-01"), 1, 1),
        (2, ORDER, None, parse_ts("2020-02-01"), 5, 5),
        (3, STOCK_ITEM, parse_ts("2020-02-01"), parse_ts("2020-03-01"), 2, 3),
        (4, ORDER, parse_ts("2020-02-01"), parse_ts("2020-03-01"), 3, 5),
    ]
    assert collect_sorted(
        warehouse.quarantine(DIM_STOCK_ITEM).read(), "reject_reasons"
    ) == [("color:missing",)]
    assert collect_sorted(
        warehouse.quarantine(FACT_ORDER).read(), "reject_reasons"
    ) == [
        ("last_modified_when:missing",),
        ("order_id:missing",),
    ]
    assert collect_sorted(warehouse.table(DIM_DATE).read().groupBy("year").count()) == [
        (2019, 365),
        (2020, 366),
    ]


def test_backfill_applies_late_revisions_and_ignores_stale_ones(warehouse, command):
    on_time_lines = [
        make_order_line(1, "2020-01-05"),
        make_order_line(2, "2020-02-25"),
        make_order_line(3, "2020-01-05"),
    ]
    revision_times = {
        1: "2020-02-12",
        2: "2020-01-05",
        3: "2020-01-05",
        4: "2020-01-05",
        5: "2020-03-02",
    }
    late_lines = [
        make_order_line(order_id, modified_at, received="2020-03-02")
        for order_id, modified_at in revision_times.items()
    ]

    command(
        "daily-load",
        "2020-03-01",
        order_lines=on_time_lines,
        stock_item_versions=VERSIONS,
    )
    command("backfill-orders", "2020-03-03", order_lines=on_time_lines + late_lines)
    command("backfill-orders", "2020-03-04", order_lines=on_time_lines + late_lines)
    assert collect_sorted(
        warehouse.table(FACT_ORDER).read(), "order_id", "stock_item_key", "lineage_key"
    ) == [
        (1, 2, 4),
        (2, 3, 2),
        *[(3, 1, 4)] * 2,
        (4, 1, 4),
    ]
    assert collect_sorted(RunLog(warehouse).entries(), "lineage_key", "staged_rows")[
        2:
    ] == [(3, 0), (4, 4), (5, 0), (6, 0)]
    assert RunLog(warehouse).last_cutoff(ORDER) == compute_cutoff(
        parse_ts("2020-03-01")
    )


def test_source_row_counts_reconcile_after_backfill(
    spark, warehouse, command, tmp_path
):
    late_arrival = {"received_at": parse_ts("2020-03-02")}
    on_time_lines = [
        make_order_line(1, "2020-01-05"),
        make_order_line(2, "2020-02-12"),
        make_order_line(None, "2020-01-06"),
        make_order_line(3, None, "2020-01-07"),
    ]
    lines = [
        *on_time_lines,
        make_order_line(1, "2020-01-09")
        | late_arrival
        | {"order_date": date(2017, 5, 5)},
        *[on_time_lines[2] | late_arrival] * 2,
    ]
    arrivals = [(7, row[-1], late_arrival["received_at"]) for row in VERSIONS[1:3]]
    full_tables = {
        "order_lines": lines,
        "stock_item_versions": VERSIONS * 2,
        "stock_item_arrivals": arrivals * 2,
    }
    sources = Sources(spark, write_sources(tmp_path / "everything", **full_tables))

    command(
        "daily-load",
        "2020-03-01",
        order_lines=on_time_lines,
        stock_item_versions=VERSIONS[::3],
    )
    with pytest.raises(IntegrityError, match="4 order lines, but the feed has 7"):
        audit_orders(sources, warehouse)
    for name, day in [
        ("backfill-orders", "01"),
        ("backfill-orders", "04"),
        ("repair-keys", "05"),
    ]:
        command(name, f"2020-03-{day} 12:00", **full_tables)

    totals = audit_orders(sources, warehouse).groupBy("disposition").sum("row_count")
    assert collect_sorted(totals) == [
        ("incomplete", 4),
        ("stored", 2),
        ("superseded", 1),
    ]
    assert warehouse.table(DIM_STOCK_ITEM).read().count() == 3
    assert collect_sorted(
        warehouse.quarantine(DIM_STOCK_ITEM).read(), "reject_reasons"
    ) == [("color:missing",)]
    fact = warehouse.table(FACT_ORDER).read()
    assert collect_sorted(fact, "order_id", "stock_item_key", "lineage_key") == [
        (1, 1, 4),
        (2, 3, 4),
    ]
    assert set(collect_sorted(fact, "order_date")) <= set(
        collect_sorted(warehouse.table(DIM_DATE).read(), "date_key")
    )


def test_backfill_filters_to_candidate_orders_before_aggregating(spark):
    source_df = make_df(spark, "order_lines", [make_order_line(1, "2020-01-09")])
    existing_df = make_df(
        spark,
        "order_lines",
        [make_order_line(order_id, "2020-01-05") for order_id in range(50)],
    ).checkpoint()
    plan = get_executed_plan(find_missed_revisions(existing_df, source_df))
    assert (
        plan.index("partial_count") < plan.index("LeftSemi") < plan.index("ExistingRDD")
    )


def test_sales_summary_recovers_from_failure_and_skipped_updates(
    spark, warehouse, tmp_path
):
    def make_sale(
        order_id: int, modified_at: str, item_id: int | None, quantity: int
    ) -> dict:
        return make_order_line(order_id, modified_at) | {
            "stock_item_id": item_id,
            "quantity": quantity,
        }

    lines = [
        make_sale(1, "2020-01-05", 7, 2),
        make_sale(2, "2020-01-06", None, 3),
        make_sale(1, "2020-02-05", None, 1),
    ]
    lines += [
        make_sale(3, "2020-02-20", 8, 5),
        make_sale(2, "2020-03-10", None, 9),
        make_sale(4, "2020-04-10", 8, 1),
    ]
    sources = Sources(spark, write_sources(tmp_path, order_lines=lines))
    options = OrderOptions(sales_summary=True)
    update_orders(sources, warehouse, parse_ts("2020-02-01"), options)
    with pytest.raises(ConnectionError):
        update_orders(
            sources,
            FailingWarehouse(spark, warehouse.root, unloggable=ORDER),
            parse_ts("2020-02-10"),
            options,
        )
    update_orders(sources, warehouse, parse_ts("2020-04-01"))
    for _ in range(2):
        update_orders(sources, warehouse, parse_ts("2020-05-01"), options)

    changes = warehouse.table(SALES_CHANGES).read()
    assert collect_sorted(
        changes, "lineage_key", "stock_item_id", "action", "total_quantity"
    ) == [
        (1, None, "insert", 3),
        (1, 7, "insert", 2),
        (2, None, "update", 4),
        (2, 7, "delete", 0),
        (4, None, "update", 10),
        (4, 8, "insert", 6),
    ]
    summary = warehouse.table(SALES_SUMMARY).read()
    assert collect_sorted(summary, "stock_item_id", "line_count", "total_quantity") == [
        (None, 2, 10),
        (8, 2, 6),
    ]


def test_key_repair_resolves_late_arriving_dimension_versions_and_members(
    warehouse, command
):
    lines = [
        make_order_line(1, "2020-01-05"),
        make_order_line(2, "2020-02-12"),
        make_order_line(3, "2020-02-25") | {"picker_id": 5},
    ]
    all_people = [*PEOPLE, (5, "Cy Ek")]
    command(
        "daily-load",
        "2020-03-01",
        order_lines=lines,
        stock_item_versions=VERSIONS[::3],
        people=PEOPLE,
    )
    command(
        "daily-load",
        "2020-03-02",
        order_lines=lines,
        stock_item_versions=VERSIONS,
        people=all_people,
    )
    command("repair-keys", "2020-03-03", stock_item_versions=VERSIONS)
    command("repair-keys", "2020-03-04", stock_item_versions=VERSIONS)
    assert collect_sorted(
        warehouse.table(DIM_STOCK_ITEM).read(),
        "stock_item_key",
        "valid_from",
        "valid_to",
    ) == [
        (1, parse_ts("2020-01-01"), parse_ts("2020-02-10")),
        (2, parse_ts("2020-02-20"), None),
        (3, parse_ts("2020-02-10"), parse_ts("2020-02-20")),
    ]
    assert collect_sorted(
        warehouse.table(FACT_ORDER).read(),
        "order_id",
        "stock_item_key",
        "picker_key",
        "lineage_key",
    ) == [
        (1, 1, 0, 2),
        (2, 3, 0, 5),
        (3, 2, 3, 5),
    ]
    assert collect_sorted(RunLog(warehouse).entries(), "lineage_key", "staged_rows")[
        2:
    ] == [(3, 0), (4, 0), (5, 2), (6, 0)]
