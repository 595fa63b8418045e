"""Daily load cutoffs and detection of late-arriving changes."""

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, make_dt_interval

from starmart.orders.revisions import summarize_revisions

# How long a change may take to reach the warehouse and still be included in the load covering its event time.
ALLOWED_LATENESS = timedelta(minutes=5)


def compute_cutoff(run_start: datetime) -> datetime:
    """Return the cutoff for a run starting at `run_start`, truncated to seconds. Naive datetimes are treated as UTC."""
    if run_start.tzinfo is not None:
        run_start = run_start.astimezone(UTC).replace(tzinfo=None)
    return (run_start - ALLOWED_LATENESS).replace(microsecond=0)


def assign_revisions_to_runs(lines: DataFrame, daily_at: time) -> DataFrame:
    """Return each revision with its daily run's `cutoff_time` and an `is_missed` flag for late arrivals."""
    run_start = datetime.combine(datetime(2000, 1, 2), daily_at)
    cutoff = compute_cutoff(run_start)
    since_midnight = cutoff - datetime.combine(cutoff, time.min)
    day_cutoff = expr("cast(date(last_modified_when) AS timestamp_ntz)") + lit(
        since_midnight
    )
    return (
        summarize_revisions(lines, "max(received_at) AS arrived")
        .withColumn(
            "cutoff_time",
            day_cutoff
            + make_dt_interval((col("last_modified_when") > day_cutoff).cast("int")),
        )
        .withColumn(
            "is_missed", col("arrived") > col("cutoff_time") + lit(run_start - cutoff)
        )
    )


def summarize_cutoff_windows(lines: DataFrame, daily_at: time) -> DataFrame:
    """Count revisions, orders, lines and late-arriving revisions per daily cutoff."""
    return (
        assign_revisions_to_runs(lines, daily_at)
        .groupBy("cutoff_time")
        .agg(
            expr("count(*) AS revision_count"),
            expr("count(DISTINCT order_id) AS order_count"),
            expr("sum(line_count) AS line_count"),
            expr("count_if(is_missed) AS missed_revisions"),
        )
    )
