"""Skew-resistant window functions over each key's rows in time order.

`Window.partitionBy(key)` sorts all rows of a key in one task. `Timeline` detects hot keys by sampling and
range-partitions their rows into evenly sized slices, regardless of their distribution over time. The window runs
within each slice, and one summary row per slice propagates sums and lag/lead values across slice boundaries. All
other keys use an ordinary window. Sampling affects only partitioning, never the result.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starmart.operators.joins import join_null_safe
from starmart.operators.skew import find_hot_keys, is_broadcastable
from starmart.session import materialize


class WindowScan(NamedTuple):
    """A window function decomposed into the expressions needed to evaluate it per slice."""

    within_slice: Column
    slice_summary: Column
    from_other_slices: Callable[[str], Column]
    combine: Callable[[Column, Column], Column] = coalesce
    whole_instant: bool = False


class Timeline:
    """A skew-resistant window partitioned by `keys` and ordered by `time_column`, then the tiebreakers in `ties`.

    The ordering columns must uniquely identify rows within a key. Set `unique` to False if they do not and the
    order of tied rows does not matter. Null timestamps sort first. Use it like a window:

        by_account = Timeline(["account_id"], "booked_at", ties=["entry_id"])
        by_account.with_columns(entries, balance=by_account.running_sum("amount"))
    """

    def __init__(
        self,
        keys: Sequence[str],
        time_column: str,
        ties: Sequence[str] = (),
        unique: bool = True,
    ):
        self._keys = list(keys)
        self._time = time_column
        self._order = [time_column, *ties]
        self._unique = unique
        self._slice_key = [*keys, "_slice"]
        self._rows = Window.partitionBy(*self._slice_key).orderBy(*self._order)
        self._slices = Window.partitionBy(*keys).orderBy("_slice")

    def running_sum(
        self, value: str | Column, whole_instant: bool = False
    ) -> WindowScan:
        """Sum `value` through the current row; `whole_instant` also includes all rows with the same timestamp."""
        if whole_instant:
            frame = self._rows.orderBy(self._time).rangeBetween(
                Window.unboundedPreceding, Window.currentRow
            )
        else:
            frame = self._rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return WindowScan(
            F.sum(value).over(frame),
            F.sum(value),
            lambda summary: F.sum(summary).over(
                self._slices.rowsBetween(Window.unboundedPreceding, -1)
            ),
            lambda local_sum, offset: coalesce(local_sum + offset, local_sum, offset),
            whole_instant,
        )

    def previous(self, *columns: str) -> WindowScan:
        """Get a struct of `columns` from the previous row (lag); null on a key's first row."""
        value = struct(*columns)
        return WindowScan(
            lag(value).over(self._rows),
            max_by(value, struct(*self._order)),
            lambda summary: lag(summary).over(self._slices),
        )

    def next(self, *columns: str) -> WindowScan:
        """Get a struct of `columns` from the next row (lead); null on a key's last row."""
        value = struct(*columns)
        return WindowScan(
            lead(value).over(self._rows),
            min_by(value, struct(*self._order)),
            lambda summary: lead(summary).over(self._slices),
        )

    def latest(self, column: str) -> WindowScan:
        """Forward-fill `column` with its last non-null value up to and including the current row."""
        return WindowScan(
            last(column, True).over(
                self._rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            max_by(column, when(isnotnull(column), struct(*self._order))),
            lambda summary: last(summary, True).over(
                self._slices.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )

    def with_columns(self, rows: DataFrame, **scans: WindowScan) -> DataFrame:
        """Add one column per scan to `rows`. Hot key detection and slicing run eagerly."""
        regular_df, sliced_df = (
            (rows, None) if is_broadcastable(rows) else self.divide(rows)
        )
        result = _apply_slice_windows(
            regular_df.withColumn("_slice", lit(0)), scans
        ).drop("_slice")
        if sliced_df is None:
            return result
        return result.union(
            self._across_slices(sliced_df, scans).selectExpr(*result.columns)
        )

    def divide(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split `rows` into regular-key rows and hot-key rows with a `_slice` id (None if no key is hot)."""
        hot_keys = find_hot_keys(rows, self._keys, self._order if self._unique else ())
        if hot_keys is None:
            return rows, None
        is_hot = xxhash64(*self._keys) == col("_key_hash")
        hot_df = rows.join(hot_keys, is_hot, "left_semi").repartitionByRange(
            *self._keys, *self._order
        )
        # Range bounds are sampled, so materialize the slices to keep them stable across multiple reads.
        return rows.join(hot_keys, is_hot, "left_anti"), materialize(
            hot_df.withColumn("_slice", spark_partition_id())
        )

    def _across_slices(
        self, sliced_df: DataFrame, scans: Mapping[str, WindowScan]
    ) -> DataFrame:
        """Evaluate `scans` across slices. Each broadcast has at most one row per hot key plus one per partition."""
        summary_exprs = (scan.slice_summary.alias(name) for name, scan in scans.items())
        carry_exprs = (
            scan.from_other_slices(name).alias(f"_carried_{name}")
            for name, scan in scans.items()
        )
        slice_summaries = broadcast(
            sliced_df.groupBy(*self._slice_key)
            .agg(F.min(self._time).alias("_begins"), *summary_exprs)
            .select(*self._slice_key, "_begins", *carry_exprs)
        )
        combined_exprs = {
            name: scan.combine(col(name), col(f"_carried_{name}"))
            for name, scan in scans.items()
        }
        partial_df = _apply_slice_windows(
            sliced_df.repartitionById(sliced_df.rdd.getNumPartitions(), "_slice"), scans
        )
        result = join_null_safe(
            partial_df, slice_summaries, self._slice_key
        ).withColumns(combined_exprs)

        range_columns = [name for name, scan in scans.items() if scan.whole_instant]
        if not range_columns:
            return result
        # Rows with the same timestamp can span slices. They all take their value from the last of those slices.
        timestamp_key = [*self._keys, self._time]
        boundary_values = (
            join_null_safe(sliced_df, slice_summaries, self._slice_key)
            .filter(f"{self._time} = _begins")
            .groupBy(
                *timestamp_key,
                "_slice",
                *(f"_carried_{name}" for name in range_columns),
            )
            .agg(*(scans[name].slice_summary.alias(name) for name in range_columns))
            .groupBy(*timestamp_key)
            .agg(
                *(
                    max_by(combined_exprs[name], "_slice").alias(f"_final_{name}")
                    for name in range_columns
                )
            )
        )
        joined_df = join_null_safe(
            result, broadcast(boundary_values), timestamp_key, "left"
        )
        return joined_df.withColumns(
            {name: coalesce(f"_final_{name}", name) for name in range_columns}
        )


def _apply_slice_windows(rows: DataFrame, scans: Mapping[str, WindowScan]) -> DataFrame:
    return rows.withColumns({name: scan.within_slice for name, scan in scans.items()})
