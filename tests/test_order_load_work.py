"""Check that the order load avoids unnecessary shuffles of wide order line rows."""

from starmart.orders.fact import (
    DIMENSION_ROLES,
    StagedOrders,
    register_members,
    with_dimension_keys,
)
from starmart.session import materialize_as_table
from starmart.sources.warehouse import Warehouse
from tests.support import get_executed_plan, make_df, collect_sorted


def test_key_lookup_shuffles_lines_once_for_all_dimension_roles(strained):
    warehouse = Warehouse.scratch(strained)
    members = strained.range(10, 13)
    register_members(
        warehouse, *map(members.toDF, ("city_id", "customer_id", "person_id"))
    )
    ids = [
        (10, 11, 12, None),
        (10, 11, 12, None),
        (10, 11, None, 12),
        (99, None, 10, 11),
    ]
    lines = make_df(
        strained,
        "order_lines",
        [dict(zip((f"{role}_id" for role in DIMENSION_ROLES), row)) for row in ids],
    )
    keyed_lines = with_dimension_keys(warehouse, materialize_as_table(lines))
    keys = collect_sorted(keyed_lines, *(f"{role}_key" for role in DIMENSION_ROLES))
    assert keys == [(0, 0, 1, 2), (1, 2, 0, 3), (1, 2, 3, 0), (1, 2, 3, 0)]
    plan_above_item_lookup = get_executed_plan(keyed_lines).partition("Window")[0]
    assert plan_above_item_lookup.count("Exchange hashpartitioning") == 1


def test_stored_lines_are_not_shuffled_when_few_staged_orders_are_updates(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    stored, lines = (
        materialize_as_table(session.range(n, n + 30_000).toDF("order_id"))
        for n in (0, 29_990)
    )
    unchanged = StagedOrders(
        lines, lines.limit(0), 30_000, [], 29_990, 59_989
    ).same_orders(stored)(stored, "left_anti")
    assert "Exchange hashpartitioning" not in get_executed_plan(unchanged)
    assert collect_sorted(unchanged) == [(order_id,) for order_id in range(29_990)]
