"""Operators for time series with at most one row per key and calendar period.

The number of periods bounds the rows per key, so ordinary window functions are safe from data skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead

from starmart.functions.time import PERIOD_MONTHS, month_index


def running_total(
    value: str | Column, keys: Sequence[str], period_column: str
) -> Column:
    """Return the cumulative sum of `value` through each period; null until the first non-null value."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(period_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(cumulative_window).cast("decimal(28,2)")


def fill_missing_periods(
    df: DataFrame,
    keys: Sequence[str],
    period_column: str,
    period: str,
    end_date: date,
    flow_columns: Sequence[str],
) -> DataFrame:
    """Fill gaps so each key has a row for every period from its first through the one containing `end_date`.

    `period_column` holds each period's last day. Added rows have `is_idle` set and zero in `flow_columns`; other
    columns, such as balances, are forward-filled. Later periods are dropped.
    """
    step = PERIOD_MONTHS[period]
    stop_month = ((end_date.year * 12 + end_date.month - 1) // step + 2) * step - 1
    next_month = lead("_month", default=stop_month).over(
        Window.partitionBy(*keys).orderBy(period_column)
    )
    return (
        df.withColumn("_month", month_index(period_column))
        .filter(f"_month < {stop_month}")
        .withColumn("_following", next_month)
        .selectExpr(
            "*", f"explode(sequence(0, _following - _month - 1, {step})) AS _ahead"
        )
        .withColumns(
            {
                period_column: expr(f"last_day(add_months({period_column}, _ahead))"),
                **{
                    column: expr(f"if(_ahead = 0, {column}, 0)")
                    for column in flow_columns
                },
                "is_idle": expr("_ahead > 0"),
            }
        )
        .drop("_month", "_following", "_ahead")
    )
