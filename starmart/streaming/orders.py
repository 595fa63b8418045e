"""Streaming jobs that apply change feeds to the stock item history and current orders tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starmart.operators.joins import match_on_keys
from starmart.operators.versions import merge_versions
from starmart.orders.revisions import (
    get_latest_revision_lines,
    filter_valid_revision_keys,
    filter_missing_revision_keys,
    with_totals,
)
from starmart.orders.stock_items import deduplicate_versions
from starmart.orders.tables import CURRENT_ORDERS, STOCK_ITEM_HISTORY
from starmart.session import materialize_as_table, run_concurrently
from starmart.sources.raw import SCHEMAS
from starmart.sources.warehouse import TableSpec, Warehouse
from starmart.streaming.arrivals import batch_writer
from starmart.streaming.journals import Journal

ORDER_QUARANTINE = TableSpec(
    "quarantine/current_orders", f"{SCHEMAS['order_lines']}, reject_reasons string"
)


def maintain_item_history(
    versions: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Merge deduplicated versions into `STOCK_ITEM_HISTORY`. A late one splits the validity interval it falls in."""
    history_table = warehouse.table(STOCK_ITEM_HISTORY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_versions(history_table, deduplicate_versions(batch_df), "stock_item_id")

    return batch_writer(versions, warehouse, STOCK_ITEM_HISTORY.name, process_batch)


def maintain_current_orders(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each order's latest revision into `CURRENT_ORDERS`, and quarantine lines with missing revision keys.

    A newer revision replaces the stored lines, new lines of the same revision are added, and an older one is ignored.
    """
    orders_table = warehouse.table(CURRENT_ORDERS)
    quarantine = Journal(warehouse, ORDER_QUARANTINE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = with_totals(filter_valid_revision_keys(batch_df)).drop(
            "received_at"
        )
        match_fn = match_on_keys(
            ["order_id"], materialize_as_table(updates_df.select("order_id").distinct())
        )
        run_concurrently(
            warehouse.spark,
            lambda: quarantine.add(filter_missing_revision_keys(batch_df), batch_id),
            lambda: orders_table.merge(
                match_fn,
                lambda matched_df: get_latest_revision_lines(
                    matched_df.unionByName(updates_df)
                ),
                batch=batch_id,
            ),
        )

    return batch_writer(lines, warehouse, CURRENT_ORDERS.name, process_batch)
