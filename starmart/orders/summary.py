"""Sales summary by month and item, maintained incrementally from the order fact, and its change log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from starmart.operators.joins import join_null_safe
from starmart.operators.reshape import union_by_name
from starmart.orders.fact import StagedOrders
from starmart.orders.tables import FACT_ORDER, SALES_CHANGES, SALES_SUMMARY
from starmart.session import materialize_as_table
from starmart.sources.run_log import Run
from starmart.sources.warehouse import Warehouse

_GROUP_KEYS = ["order_month", "stock_item_id"]
_MEASURES = ["line_count", "total_quantity", "total_excluding_tax", "tax_amount"]


def get_summary_cutoff(warehouse: Warehouse) -> datetime | None:
    """Return the cutoff of the last load that wrote to the change log, even if that load did not complete."""
    cutoff_iso = warehouse.table(SALES_CHANGES).notes.get("cutoff")
    return cutoff_iso and datetime.fromisoformat(cutoff_iso)


def restate_sales(warehouse: Warehouse, run: Run, staged: StagedOrders) -> None:
    """Log the summary changes caused by the `staged` orders, then apply them. Call before updating the fact table.

    The change log stores each group's new totals, so a restarted load can replay it without double counting.
    """
    change_log = warehouse.table(SALES_CHANGES)
    summary = warehouse.table(SALES_SUMMARY)
    if change_log.notes.get("batch") != run.lineage_key:
        change_log.append(
            run.stamp(_compute_summary_changes(warehouse, staged)),
            run.lineage_key,
            cutoff=run.cutoff.isoformat(),
        )
    changes = change_log.read().filter(col("lineage_key") == run.lineage_key)
    summary.merge(
        lambda existing, how: join_null_safe(
            existing, changes.select(*_GROUP_KEYS), _GROUP_KEYS, how
        ),
        lambda existing: changes.filter("action != 'delete'"),
        summary.periods_of(changes),
    )


def _compute_summary_changes(warehouse: Warehouse, staged: StagedOrders) -> DataFrame:
    fact = warehouse.table(FACT_ORDER)
    summary = warehouse.table(SALES_SUMMARY)
    replaced_lines = staged.same_orders()(fact.read(), "left_semi")
    signed_measures = [
        _select_line_measures(staged.lines),
        _negate_measures(_select_line_measures(replaced_lines)),
    ]
    if fact.notes.get("lines_changed_by") != warehouse.table(SALES_CHANGES).notes.get(
        "batch"
    ):
        # A backfill or a load that skipped the summary left it stale: reconcile once against the full fact table.
        signed_measures += [
            _select_line_measures(fact.read()),
            _negate_measures(summary.read()),
        ]
    deltas = (
        union_by_name(signed_measures)
        .groupBy(*_GROUP_KEYS)
        .agg(*(F.sum(measure).alias(measure) for measure in _MEASURES))
    )
    deltas = materialize_as_table(
        deltas.filter(" OR ".join(f"{measure} != 0" for measure in _MEASURES))
    )
    previous_totals = summary.read(summary.periods_of(deltas)).select(
        *_GROUP_KEYS, struct(*_MEASURES).alias("old")
    )
    return join_null_safe(deltas, previous_totals, _GROUP_KEYS, "left").selectExpr(
        *_GROUP_KEYS,
        "if(old IS NULL, 'insert', if(old.line_count + line_count = 0, 'delete', 'update')) AS action",
        *(f"nvl(old.{measure}, 0) + {measure} AS {measure}" for measure in _MEASURES),
    )


def _select_line_measures(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "last_day(order_date) AS order_month",
        "stock_item_id",
        "1L AS line_count",
        "nvl(quantity, 0L) AS total_quantity",
        "nvl(total_excluding_tax, 0) AS total_excluding_tax",
        "nvl(tax_amount, 0) AS tax_amount",
    )


def _negate_measures(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *_GROUP_KEYS, *(f"-{measure} AS {measure}" for measure in _MEASURES)
    )
