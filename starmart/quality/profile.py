"""Data profiling with bounded memory use, regardless of table size."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, try_divide

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact row and null counts, max string length and approximate distinct count in one scan."""
    profile_exprs = ", ".join(
        f"""named_struct(
            'column_name', '{name}',
            'row_count', count(*),
            'null_count', count(*) - count({name}),
            'max_length', {f"max(length({name}))" if data_type == "string" else "int(null)"},
            'distinct_estimate',
                hll_sketch_estimate(hll_sketch_agg(if({name} IS NULL, null, xxhash64({name})), {_HLL_BITS})))"""
        for name, data_type in df.dtypes
    )
    return df.selectExpr(f"array({profile_exprs}) AS profiles").selectExpr(
        "inline(profiles)"
    )


def profile_lateness(
    df: DataFrame, event_col: str, arrival_col: str, thresholds: Sequence[timedelta]
) -> DataFrame:
    """Count the rows whose delay from event time to arrival exceeds each threshold, in one scan.

    Rows with a null event time are excluded.
    """
    count_exprs = ", ".join(
        f"""named_struct(
            'allowance_seconds', {seconds}L,
            'row_count', count({event_col}),
            'late_count', count_if(delay > INTERVAL {seconds} SECONDS))"""
        for seconds in (threshold // timedelta(seconds=1) for threshold in thresholds)
    )
    return (
        df.selectExpr(event_col, f"{arrival_col} - {event_col} AS delay")
        .selectExpr(f"array({count_exprs}) AS counts")
        .selectExpr("inline(counts)")
        .withColumn("late_share", try_divide("late_count", "row_count"))
    )


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values that account for at least `min_share` of a column's non-null rows.

    The first pass finds candidates in bounded memory, with no false negatives. The second counts only those
    candidates, so the long tail of rare values is never shuffled.
    """
    values = df.selectExpr(f"{column} AS value").filter("value IS NOT NULL")
    # Safe to broadcast: there are at most 2 / min_share candidates.
    candidates = broadcast(
        values.freqItems(["value"], min_share / 2).selectExpr(
            "explode(value_freqItems) AS key_id"
        )
    )
    return (
        values.join(candidates, expr("value = key_id"), "left")
        .groupBy("key_id")
        .agg(expr("count(*) AS estimated_count"))
        .selectExpr(
            "collect_list(struct(*)) AS counted", "sum(estimated_count) AS total_count"
        )
        .selectExpr("inline(counted)", "total_count")
        .filter(
            f"key_id IS NOT NULL AND estimated_count >= total_count * {min_share}BD"
        )
    )
