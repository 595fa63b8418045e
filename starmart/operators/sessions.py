"""Sessionization: grouping each key's events into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from starmart.functions.time import epoch_micros


def merge_sessions(
    intervals: DataFrame, key: str, gap: timedelta, sum_columns: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals (`first_time`, `last_time`) that are at most `gap` apart, summing `sum_columns`.

    An interval may be a single event or an existing session, so sessions can be updated incrementally. Intervals
    that start in the same `gap`-sized time bucket always share a session and are pre-aggregated before the shuffle,
    so the rows one key sends to a task are bounded by its time range rather than its event count.
    """
    aggregations = [
        expr("min(first_time) AS first_time"),
        expr("max(last_time) AS last_time"),
        *(F.sum(column).alias(column) for column in sum_columns),
    ]
    buckets = (
        intervals.withColumn("_micros", epoch_micros("first_time"))
        .groupBy(
            key,
            expr(
                f"_micros - pmod(_micros, {max(1, gap // timedelta(microseconds=1))}) AS _cell"
            ),
        )
        .agg(*aggregations)
    )
    window = Window.partitionBy(key).orderBy("_cell")
    session_expiry = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(gap)
    return (
        buckets.withColumn("_begins", col("first_time") > session_expiry)
        .withColumn("_session", count_if("_begins").over(window))
        .groupBy(key, "_session")
        .agg(*aggregations)
        .drop("_session")
    )
