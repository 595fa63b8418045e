"""Check physical plan properties that cannot be verified from query results."""

import re

import pytest

from starmart.cli import QUERIES
from starmart.orders.fact import stage_orders
from starmart.sources.raw import Sources
from tests.support import parse_ts, get_executed_plan, collect_sorted


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_executed_plan(QUERIES[name](spark, sample_dir))


def test_snapshot_scans_ledger_once_with_column_pruning(plan):
    snapshot_plan = plan("account_monthly_snapshot")
    [scan] = re.findall(r"FileScan parquet \[transaction_id.*", snapshot_plan)
    assert "posted_at" not in scan and "IsNotNull(account_id)" in scan
    assert snapshot_plan.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize(
    "name", ["top_customers_by_atm_outflow", "ledger_audit_sample"]
)
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["fact_period_rollup", "account_balance_deciles", "order_key_lookup"]
)
def test_reports_avoid_single_partition_nested_loop_joins_and_python_udfs(plan, name):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|Python|InPandas", plan(name)
    )


def test_merge_pushes_down_staged_order_id_range(spark, sample_dir, warehouse):
    feed = Sources(spark, sample_dir)["order_lines"]
    staged = stage_orders(
        warehouse, feed, parse_ts("2024-06-01"), parse_ts("2024-06-08")
    )
    stored = feed.select("order_id")
    staged_ids = set(collect_sorted(staged.lines, "order_id"))
    replaced, unchanged = (
        staged.same_orders()(stored, how) for how in ("left_semi", "left_anti")
    )
    assert f"GreaterThanOrEqual(order_id,{min(staged_ids)[0]})" in get_executed_plan(
        replaced
    )
    assert collect_sorted(replaced) == [
        row for row in collect_sorted(stored) if row in staged_ids
    ]
    assert collect_sorted(unchanged) == [
        row for row in collect_sorted(stored) if row not in staged_ids
    ]


def test_empty_load_without_id_range_replaces_no_orders(spark, sample_dir, warehouse):
    feed = Sources(spark, sample_dir)["order_lines"]
    join_staged_orders = stage_orders(
        warehouse, feed, parse_ts("1990-01-01"), parse_ts("1990-01-02")
    ).same_orders()
    assert [
        join_staged_orders(feed, how).count() for how in ("left_semi", "left_anti")
    ] == [0, feed.count()]


def test_fact_slice_filters_accounts_and_dates_before_first_shuffle(plan):
    plan_above_scan, scan = re.split(
        r"(FileScan parquet \[transaction_id.*)", plan("fact_slice_by_attributes")
    )[:2]
    assert "LeftSemi" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    assert re.search(r"transaction_date#\d+ <= 2024-12-31", scan)
