"""Distributed row numbers, ntiles and ranks over a whole table or very large groups.

A window function would shuffle the table, or each group, into a single task. These operators range-partition on the
sort keys, which stays balanced regardless of group size, and offset each partition by the row count before it.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from starmart.operators.joins import join_aggregates
from starmart.session import materialize

Ordering = Sequence[str | Column]

# `monotonically_increasing_id` stores the row's offset within its partition in this many low bits, and the
# partition ID in the upper bits.
_ROW_OFFSET_BITS = 33


class NumberedRows(NamedTuple):
    """A materialized DataFrame of numbered rows and its row count."""

    rows: DataFrame
    row_count: int


def number_rows(
    df: DataFrame, output_col: str, order_by: Ordering, start: int = 1
) -> NumberedRows:
    """Add consecutive row numbers from `start` as `output_col`. `order_by` must uniquely identify each row."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range bounds are sampled, so materialize to ensure that counting and reading see the same partitioning.
    with_ids = materialize(ordered.withColumn("_place", monotonically_increasing_id()))
    partition_id = f"int(shiftright(_place, {_ROW_OFFSET_BITS}))"
    row_counts = dict(with_ids.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    row_number = f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}] + _place % {2**_ROW_OFFSET_BITS}"
    return NumberedRows(
        with_ids.withColumn(output_col, expr(row_number)).drop("_place"),
        sum(row_counts.values()),
    )


def with_ntile(
    df: DataFrame,
    output_col: str,
    num_tiles: int,
    order_by: Ordering,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Split each ordered group into `num_tiles` buckets whose sizes differ by at most one, larger buckets first."""
    numbered, row_count = number_rows(df, "_number", [*partition_by, *order_by])
    if partition_by:
        with_bounds = join_aggregates(
            numbered, _get_group_bounds(numbered, partition_by), partition_by
        )
    else:
        with_bounds = numbered.selectExpr("*", "1L AS _first", f"{row_count}L AS _last")
    tile = ntile_from_row_number(
        "_number - _first + 1", "_last - _first + 1", num_tiles
    )
    return with_bounds.withColumn(output_col, tile).drop("_number", "_first", "_last")


def ntile_from_row_number(row_number: str, group_size: str, num_tiles: int) -> Column:
    """Compute the ntile, as in `with_ntile`, from SQL expressions for the `row_number` and `group_size`."""
    if num_tiles < 1:
        raise ValueError("tiles must be positive")
    offset = f"({row_number} - 1)"
    base_size = f"(({group_size}) div {num_tiles})"
    remainder = f"(({group_size}) % {num_tiles})"
    return expr(f"""
        1 + if({offset} < {remainder} * ({base_size} + 1),
               {offset} div ({base_size} + 1),
               ({offset} - {remainder}) div greatest({base_size}, 1))""")


def with_descending_rank(
    df: DataFrame,
    output_col: str,
    value_col: str,
    row_id: str,
    partition_by: Sequence[str],
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group with a greater `value_col`. Ties share a rank."""
    with_bounds = _with_group_and_tie_bounds(df, value_col, row_id, partition_by)
    return with_bounds.select(
        *df.columns, expr("_last - _last_tie + 1").alias(output_col)
    )


def with_cumulative_share(
    df: DataFrame,
    output_col: str,
    value_col: str,
    row_id: str,
    partition_by: Sequence[str],
) -> DataFrame:
    """Add the fraction of the group's rows whose `value_col` is at or below this row's, like `cume_dist`."""
    with_bounds = _with_group_and_tie_bounds(df, value_col, row_id, partition_by)
    return with_bounds.select(
        *df.columns,
        expr("(_last_tie - _first + 1) / (_last - _first + 1)").alias(output_col),
    )


def _with_group_and_tie_bounds(
    df: DataFrame, value_col: str, row_id: str, partition_by: Sequence[str]
) -> DataFrame:
    """Add group and tie row-number bounds by ascending `value_col`. `row_id` spreads hot values across partitions."""
    numbered = number_rows(df, "_number", [*partition_by, value_col, row_id]).rows
    tie_keys = [*partition_by, value_col]
    tie_bounds = numbered.groupBy(*tie_keys).agg(expr("max(_number) AS _last_tie"))
    return join_aggregates(
        join_aggregates(numbered, tie_bounds, tie_keys),
        _get_group_bounds(numbered, partition_by),
        partition_by,
    )


def _get_group_bounds(numbered: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return numbered.groupBy(*partition_by).agg(
        expr("min(_number) AS _first"), expr("max(_number) AS _last")
    )
