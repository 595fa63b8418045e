"""Incremental load of the stock item dimension."""

from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, expr

from starmart.functions.time import in_window, timestamp_ntz_literal
from starmart.operators.conform import (
    REJECT_REASONS_COLUMN,
    filter_accepted,
    check_schema,
    filter_rejected,
)
from starmart.operators.keyed_loads import get_max_surrogate_key
from starmart.operators.versions import merge_versions
from starmart.orders.tables import DIM_STOCK_ITEM, STOCK_ITEM_STAGING
from starmart.session import materialize_as_table, run_concurrently
from starmart.sources.run_log import RowCounts, Run
from starmart.sources.warehouse import Warehouse

VERSION_KEY = ["stock_item_id", "valid_from"]


def deduplicate_versions(feed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate versions, selecting only the key and `columns` if given. Feed duplicates are always exact copies."""
    return (feed.select(*VERSION_KEY, *columns) if columns else feed).distinct()


def with_photo_size(versions: DataFrame) -> DataFrame:
    """Replace the binary `photo` column with its size, `photo_bytes`, for display."""
    return versions.selectExpr(
        *(
            "length(photo) AS photo_bytes" if c == "photo" else c
            for c in versions.columns
        )
    )


def stage_stock_items(
    warehouse: Warehouse,
    feed: DataFrame,
    previous_cutoff: datetime | None,
    cutoff: datetime,
) -> DataFrame:
    """Overwrite staging with the versions starting between the cutoffs, or all up to `cutoff` on the initial load."""
    changes = deduplicate_versions(
        feed.filter(in_window("valid_from", previous_cutoff, cutoff))
    )
    return warehouse.table(STOCK_ITEM_STAGING).replace(changes)


def load_stock_items(warehouse: Warehouse, feed: DataFrame, run: Run) -> RowCounts:
    """Stage the run's versions, quarantine those that fail schema validation and merge the rest.

    Retrying a run that was not logged is idempotent.
    """
    staged = stage_stock_items(warehouse, feed, run.previous_cutoff, run.cutoff)
    validated = check_schema(run.stamp(staged), STOCK_ITEM_STAGING.declared)
    dimension = warehouse.table(DIM_STOCK_ITEM)
    quarantine = warehouse.quarantine(DIM_STOCK_ITEM)
    observation = Observation()
    rejects = filter_rejected(
        validated.observe(
            observation, count_if(col(REJECT_REASONS_COLUMN) == "").alias("accepted")
        )
    )
    run_concurrently(
        warehouse.spark,
        lambda: merge_versions(
            dimension, filter_accepted(validated), "stock_item_id", run.previous_cutoff
        ),
        lambda: quarantine.append(rejects, batch=run.lineage_key),
    )
    # The max surrogate key equals the row count, because keys are contiguous and versions are never deleted.
    return RowCounts(observation.get["accepted"], get_max_surrogate_key(dimension))


def add_late_versions(
    warehouse: Warehouse, feed: DataFrame, dimension_cutoff: datetime, run: Run
) -> RowCounts:
    """Merge or quarantine late-arriving versions that start at or before `dimension_cutoff`."""
    eligible_versions = deduplicate_versions(
        feed.filter(in_window("valid_from", None, dimension_cutoff))
    )
    validated = materialize_as_table(
        check_schema(run.stamp(eligible_versions), STOCK_ITEM_STAGING.declared)
    )
    dimension = warehouse.table(DIM_STOCK_ITEM)
    quarantine = warehouse.quarantine(DIM_STOCK_ITEM)
    new_rejects = (
        filter_rejected(validated)
        .join(quarantine.read(), VERSION_KEY, "left_anti")
        .select(*validated.columns)
    )
    run_concurrently(
        warehouse.spark,
        lambda: merge_versions(dimension, filter_accepted(validated), "stock_item_id"),
        lambda: quarantine.append(new_rejects),
    )
    return run.count_rows(dimension.read())


def filter_received_by(
    feed: DataFrame, arrivals: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the versions first received by `as_of`, falling back to `valid_from` for those not in `arrivals`."""
    first_arrivals = arrivals.groupBy(*VERSION_KEY).agg(
        expr("min(received_at) AS received_at")
    )
    is_received = coalesce("received_at", "valid_from") <= timestamp_ntz_literal(as_of)
    return (
        feed.join(first_arrivals, VERSION_KEY, "left")
        .filter(is_received)
        .select(*feed.columns)
    )
