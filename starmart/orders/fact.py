"""Incremental load of the order fact table."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, isnull

from starmart.dates.dimension import add_years
from starmart.functions.time import in_window
from starmart.operators.conform import build_schema_rules
from starmart.operators.joins import join_aggregates, join_salted, match_on_keys
from starmart.operators.keyed_loads import append_new_members
from starmart.operators.skew import is_broadcastable
from starmart.operators.versions import join_valid_version
from starmart.orders.revisions import (
    get_latest_revision_lines,
    split_revisions,
    filter_missing_revision_keys,
    with_totals,
)
from starmart.orders.tables import (
    CITY_KEYS,
    CUSTOMER_KEYS,
    DIM_STOCK_ITEM,
    FACT_ORDER,
    ORDER_STAGING,
    PERSON_KEYS,
)
from starmart.session import materialize_as_table, run_concurrently
from starmart.sources.run_log import RowCounts, Run
from starmart.sources.warehouse import Warehouse

UNKNOWN_KEY = 0

# For each dimension role, the lookup table that maps a line's `<role>_id` to its surrogate `<role>_key`.
DIMENSION_ROLES = {
    "city": CITY_KEYS,
    "customer": CUSTOMER_KEYS,
    "salesperson": PERSON_KEYS,
    "picker": PERSON_KEYS,
}


class StagedOrders(NamedTuple):
    """Staged order lines, rejects from the same load window, and metrics observed on the staged lines."""

    lines: DataFrame
    rejects: DataFrame
    row_count: int
    years: list[int]
    lowest_id: int | None
    highest_id: int | None

    def same_orders(
        self, existing_lines: DataFrame | None = None
    ) -> Callable[[DataFrame, str], DataFrame]:
        """Return a merge matcher for the staged orders' existing lines, limited to the staged id range.

        Most staged orders are new. If all `existing_lines` are given, a large id set is first filtered to ids found
        there; if the result is small enough to broadcast, the merge finds matches without shuffling existing lines.
        """
        in_range = col("order_id").between(self.lowest_id, self.highest_id)
        order_ids = self.lines.select("order_id").distinct()
        if (
            existing_lines is not None
            and not is_broadcastable(existing_lines)
            and not is_broadcastable(order_ids)
        ):
            existing_ids = existing_lines.filter(in_range).select("order_id").distinct()
            order_ids = materialize_as_table(
                order_ids.join(existing_ids, "order_id", "left_semi")
            )
        return match_on_keys(["order_id"], order_ids, in_range)


def register_members(
    warehouse: Warehouse, cities: DataFrame, customers: DataFrame, people: DataFrame
) -> None:
    """Assign surrogate keys to new cities, customers and people, in id order."""
    run_concurrently(
        warehouse.spark,
        lambda: append_new_members(
            warehouse.table(CITY_KEYS), cities.select("city_id")
        ),
        lambda: append_new_members(
            warehouse.table(CUSTOMER_KEYS), customers.select("customer_id")
        ),
        lambda: append_new_members(
            warehouse.table(PERSON_KEYS), people.select("person_id")
        ),
    )


def stage_orders(
    warehouse: Warehouse,
    feed: DataFrame,
    last_cutoff: datetime | None,
    cutoff: datetime,
    enforce_lengths: bool = False,
) -> StagedOrders:
    """Overwrite the staging table with each changed order's latest revision within the load window.

    With `enforce_lengths`, an entire revision is rejected if any string exceeds its length in the staging schema.
    """
    is_due = in_window("last_modified_when", last_cutoff, cutoff)
    # A line with a null change timestamp falls in no window, so its arrival time determines which load rejects it.
    is_undated = isnull("last_modified_when") & in_window(
        "received_at", last_cutoff, cutoff
    )
    changes = feed.filter(is_due)
    rejects = filter_missing_revision_keys(feed.filter(is_due | is_undated))
    if enforce_lengths:
        changes, length_rejects = split_revisions(
            changes, build_schema_rules(feed, ORDER_STAGING.declared)
        )
        rejects = rejects.unionByName(length_rejects)
    observation = Observation()
    lines = with_totals(get_latest_revision_lines(changes)).observe(
        observation,
        expr("count(*) AS row_count"),
        expr("collect_set(year(order_date)) AS years"),
        expr("min(order_id) AS lowest_id"),
        expr("max(order_id) AS highest_id"),
    )
    return StagedOrders(
        warehouse.table(ORDER_STAGING).replace(lines), rejects, **observation.get
    )


def with_dimension_keys(
    warehouse: Warehouse, lines: DataFrame, changed_after: datetime | None = None
) -> DataFrame:
    """Add the five dimension keys to materialized `lines`, using the item version valid when each line changed.

    If all lines changed after a known time, pass it as `changed_after` to prune versions that had expired by then.
    """
    versions = (
        warehouse.table(DIM_STOCK_ITEM)
        .read(lambda year: changed_after is None or year >= changed_after.year)
        .filter(isnull("valid_to") | in_window("valid_to", changed_after, None))
        .select("stock_item_id", "valid_from", "stock_item_key")
    )
    versioned_lines = join_valid_version(
        lines, versions, "stock_item_id", "last_modified_when"
    )
    return _with_role_keys(warehouse, versioned_lines, lines).selectExpr(
        *lines.columns,
        f"nvl(version.stock_item_key, {UNKNOWN_KEY}) AS stock_item_key",
        *(f"nvl({role}_key, {UNKNOWN_KEY}) AS {role}_key" for role in DIMENSION_ROLES),
    )


def merge_orders(warehouse: Warehouse, staged: StagedOrders, run: Run) -> RowCounts:
    """Upsert the staged orders, replacing their existing lines, and quarantine the rejects. Idempotent.

    Missing order years are added to the date dimension.
    """
    fact = warehouse.table(FACT_ORDER)
    existing_lines = fact.read() if fact.has_files else None

    def build_fact_rows(matched_lines: DataFrame) -> DataFrame:
        return run.stamp(
            with_dimension_keys(warehouse, staged.lines, run.previous_cutoff)
        )

    run_concurrently(
        warehouse.spark,
        lambda: fact.merge(
            staged.same_orders(existing_lines),
            build_fact_rows,
            lines_changed_by=run.lineage_key,
        ),
        lambda: add_years(warehouse, staged.years),
        lambda: warehouse.quarantine(FACT_ORDER).append(
            run.stamp(staged.rejects), batch=run.lineage_key
        ),
    )
    return RowCounts(staged.row_count, fact.read().count())


def _with_role_keys(warehouse: Warehouse, df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each role's surrogate key to `df`, which has the same ids as the materialized `lines`.

    Lookup tables too large to broadcast are joined to the distinct id combinations first, so the wide rows are
    shuffled once rather than once per table.
    """
    lookups = {
        f"{role}_id": warehouse.table(spec).read().toDF(f"{role}_key", f"{role}_id")
        for role, spec in DIMENSION_ROLES.items()
    }
    shuffle_keys = (
        []
        if is_broadcastable(lines)
        else [key for key, lookup in lookups.items() if not is_broadcastable(lookup)]
    )
    if len(shuffle_keys) > 1:
        key_mapping = id_combinations = materialize_as_table(
            lines.select(*shuffle_keys).distinct()
        )
        for join_key in shuffle_keys:
            key_mapping = join_salted(
                key_mapping,
                lookups.pop(join_key),
                [join_key],
                "left",
                like=id_combinations,
            )
        df = join_aggregates(df, key_mapping, shuffle_keys, "left", like=lines)
    for join_key, lookup in lookups.items():
        df = join_salted(df, lookup, [join_key], "left", like=lines)
    return df
