"""Order fact backfills and key repairs for late-arriving lines, item versions and dimension members."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_set, expr, year

from starmart.dates.dimension import add_years
from starmart.functions.time import in_window, year_month
from starmart.operators.joins import join_salted, match_on_keys
from starmart.orders.fact import DIMENSION_ROLES, with_dimension_keys
from starmart.orders.revisions import (
    REVISION_KEY,
    summarize_revisions,
    filter_missing_revision_keys,
    with_totals,
)
from starmart.orders.tables import FACT_ORDER, ORDER_STAGING
from starmart.session import write_and_count, materialize_as_table, run_concurrently
from starmart.sources.run_log import RowCounts, Run
from starmart.sources.warehouse import Table, Warehouse, periods_from


def find_missed_revisions(existing_lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per order that `existing_lines` lacks or holds in an older or less complete revision than `feed`.

    Existing lines are aggregated only for orders present in `feed`.
    """
    latest_revisions = materialize_as_table(
        summarize_revisions(feed)
        .groupBy("order_id")
        .agg(
            expr("max(last_modified_when) AS new_modified_when"),
            expr("max_by(line_count, last_modified_when) AS new_lines"),
            expr("max_by(amount, last_modified_when) AS new_amount"),
        )
    )
    candidates = join_salted(
        existing_lines, latest_revisions.select("order_id"), ["order_id"], "left_semi"
    )
    old_revisions = summarize_revisions(candidates).toDF(
        "order_id", "old_modified_when", "old_lines", "old_amount"
    )
    return (
        latest_revisions.join(old_revisions, "order_id", "left")
        .filter(
            "old_lines IS NULL OR (new_modified_when, new_lines) > (old_modified_when, old_lines)"
        )
        .selectExpr(
            "order_id",
            "if(old_lines IS NULL, 'insert', 'replace') AS action",
            "old_modified_when",
            "new_modified_when",
            "nvl(old_lines, 0) AS old_lines",
            "new_lines",
            "cast(new_amount - nvl(old_amount, 0) AS decimal(38,2)) AS amount_change",
        )
    )


def backfill_lines(orders: Table, feed: DataFrame) -> DataFrame:
    """Upsert the latest revisions into an order line table without dimension keys; return the missed revisions."""
    repairs, count = write_and_count(
        materialize_as_table, find_missed_revisions(orders.read(), feed)
    )
    if count:
        orders.merge(
            match_on_keys(["order_id"], repairs.select("order_id")),
            lambda _: _get_repair_lines(repairs, feed),
        )
    return repairs


def backfill_fact(
    warehouse: Warehouse, due_lines: DataFrame, late_versions: DataFrame, run: Run
) -> RowCounts:
    """Load the `due_lines` received since the last backfill and rekey lines affected by `late_versions` of items.

    Only orders whose revision, lines or keys change are written, each in full. Late lines without an order id are
    quarantined, and the late orders' years are added to the date dimension. No row is loaded or quarantined twice.
    """
    fact = warehouse.table(FACT_ORDER)
    quarantine = warehouse.quarantine(FACT_ORDER)
    is_recent = in_window("received_at", run.previous_cutoff, None)

    def find_missed_orders() -> DataFrame:
        recent_order_ids = materialize_as_table(
            due_lines.filter(is_recent).select("order_id").distinct()
        )
        candidates = join_salted(due_lines, recent_order_ids, ["order_id"], "left_semi")
        return materialize_as_table(find_missed_revisions(fact.read(), candidates))

    def find_stale_orders() -> DataFrame:
        item_starts = materialize_as_table(
            late_versions.groupBy("stock_item_id").agg(expr("min(valid_from) AS since"))
        )
        earliest_month = item_starts.agg(expr(f"min({year_month('since')})")).first()[0]
        recent_lines = fact.read(periods_from(earliest_month))
        affected_lines = join_salted(
            recent_lines, item_starts, ["stock_item_id"]
        ).filter("last_modified_when >= since")
        return _find_orders_with_stale_keys(warehouse, affected_lines)

    def quarantine_late_rejects() -> None:
        # Identical rows are separate order lines, so use exceptAll to respect duplicate counts.
        existing_rejects = quarantine.read().filter(is_recent).drop("lineage_key")
        quarantine.append(
            run.stamp(
                filter_missing_revision_keys(due_lines.filter(is_recent)).exceptAll(
                    existing_rejects
                )
            )
        )

    repairs, stale_ids, _ = run_concurrently(
        warehouse.spark, find_missed_orders, find_stale_orders, quarantine_late_rejects
    )
    changed_ids, count = write_and_count(
        materialize_as_table, repairs.select("order_id").union(stale_ids).distinct()
    )

    def rebuild_fact_rows(matched_lines: DataFrame) -> DataFrame:
        lines_to_rekey = join_salted(
            matched_lines, repairs.select("order_id"), ["order_id"], "left_anti"
        )
        columns = ORDER_STAGING.schema.names
        lines = materialize_as_table(
            lines_to_rekey.select(*columns).union(
                _get_repair_lines(repairs, due_lines).select(*columns)
            )
        )
        add_years(warehouse, lines.agg(collect_set(year("order_date"))).first()[0])
        return run.stamp(with_dimension_keys(warehouse, lines))

    if count:
        fact.merge(
            match_on_keys(["order_id"], changed_ids),
            rebuild_fact_rows,
            lines_changed_by=run.lineage_key,
        )
    return run.count_rows(fact.read())


def repair_keys(warehouse: Warehouse, run: Run) -> RowCounts:
    """Repeat the dimension key lookup for every fact line and rewrite orders with stale keys.

    A dimension member that was unknown at load time may exist now, and a late-arriving item version may cover
    part of another version's validity period.
    """
    fact = warehouse.table(FACT_ORDER)

    def rebuild_fact_rows(matched_lines: DataFrame) -> DataFrame:
        lines = materialize_as_table(matched_lines.select(*ORDER_STAGING.schema.names))
        return run.stamp(with_dimension_keys(warehouse, lines))

    stale_ids = _find_orders_with_stale_keys(warehouse, fact.read())
    if not stale_ids.isEmpty():
        fact.merge(match_on_keys(["order_id"], stale_ids), rebuild_fact_rows)
    return run.count_rows(fact.read())


def _find_orders_with_stale_keys(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Return the distinct `order_id` values of fact `lines` whose dimension keys differ from a fresh lookup."""
    roles = ["stock_item", *DIMENSION_ROLES]
    keys = array(*(f"{role}_key" for role in roles))
    existing_lines = lines.select(
        *REVISION_KEY, *(f"{role}_id" for role in roles), keys.alias("stored_keys")
    )
    stale_lines = with_dimension_keys(warehouse, existing_lines).filter(
        keys != col("stored_keys")
    )
    return materialize_as_table(stale_lines.select("order_id").distinct())


def _get_repair_lines(repairs: DataFrame, feed: DataFrame) -> DataFrame:
    revisions = repairs.select("order_id", "new_modified_when").toDF(*REVISION_KEY)
    return with_totals(join_salted(feed, revisions, REVISION_KEY, "left_semi"))
