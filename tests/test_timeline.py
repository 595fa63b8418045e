from datetime import date, timedelta

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead, struct

from starmart.operators.series import fill_missing_periods
from starmart.operators.sessions import merge_sessions
from starmart.operators.timeline import Timeline
from tests.support import parse_ts, make_df, collect_sorted


def make_events_df(spark, count: int, offset_seconds_expr: str):
    """Build skewed events where a third of the rows have a null key. Timestamps start just before the Unix epoch."""
    return spark.range(count).selectExpr(
        "id",
        f"if(id % 3 = 0, null, id % {count // 2}) AS key",
        f"timestamp_ntz '1969-12-31 23:00:00' + make_dt_interval(0, 0, 0, {offset_seconds_expr}) AS time",
        "if(id < 100 OR id % 5 = 0, null, id % 11 - 4) AS value",
    )


@pytest.mark.parametrize(
    "seconds_apart",
    ["id div 9 * 600", "id div 200", "0", "if(id = 3, 99999999999, id)"],
)
def test_sliced_windows_match_native_windows(strained, seconds_apart):
    events_df = make_events_df(strained, 400, seconds_apart)
    timeline = Timeline(["key"], "time", ties=["id"])
    actual_df = timeline.with_columns(
        events_df,
        after=timeline.running_sum("value"),
        at_time=timeline.running_sum("value", whole_instant=True),
        before=timeline.previous("id", "value"),
        beyond=timeline.next("value"),
    )
    ordered_window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = events_df.withColumns(
        {
            "after": F.sum("value").over(ordered_window),
            "at_time": F.sum("value").over(Window.partitionBy("key").orderBy("time")),
            "before": lag(struct("id", "value")).over(ordered_window),
            "beyond": lead(struct("value")).over(ordered_window),
        }
    )
    assert timeline.divide(events_df)[1].select("_slice").distinct().count() == 3
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


@pytest.mark.parametrize(
    "seconds_apart", ["id * 300", "0"], ids=["over years", "at one instant"]
)
def test_skewed_key_is_split_into_balanced_slices(spark, seconds_apart):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "50")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unskewed_df, sliced_df = Timeline(["key"], "time", ties=["id"]).divide(
        make_events_df(session, 300_000, seconds_apart)
    )
    slice_sizes = [
        row["count"] for row in sliced_df.groupBy("_slice").count().collect()
    ]
    assert (unskewed_df.count(), sum(slice_sizes), len(slice_sizes)) == (
        200_000,
        100_000,
        50,
    )
    assert max(slice_sizes) < 1.5 * 2000


def test_skips_slicing_without_skewed_keys(spark):
    assert (
        Timeline(["key"], "time").divide(make_events_df(spark, 3000, "id"))[1] is None
    )


def test_missing_periods_forward_fill_balances_and_zero_fill_flows(spark):
    series_df = make_df(
        spark,
        "key int, ends date, balance int, flow int",
        [
            (None, date(2023, 9, 30), 5, 5),
            (None, date(2024, 6, 30), 7, 2),
            (1, date(2024, 12, 31), 9, 9),
        ],
    )
    assert collect_sorted(
        fill_missing_periods(
            series_df, ["key"], "ends", "quarter", date(2024, 7, 1), ["flow"]
        )
    ) == [
        (None, date(2023, 9, 30), 5, 5, False),
        (None, date(2023, 12, 31), 5, 0, True),
        (None, date(2024, 3, 31), 5, 0, True),
        (None, date(2024, 6, 30), 7, 2, False),
        (None, date(2024, 9, 30), 7, 0, True),
    ]


@given(
    spans=st.lists(
        st.tuples(st.integers(-60, 200), st.sampled_from([0, 0, 0, 7, 45])),
        min_size=8,
        max_size=25,
    )
)
@example(spans=[(-9, 0), (9, 0), (19, 0), (30, 60), (35, 0), (100, 0), (111, 0)])
def test_merge_sessions_matches_sequential_interval_merge(spark, spans):
    epoch = parse_ts("1970-01-01")
    minute = timedelta(minutes=1)
    intervals = sorted(
        (epoch + offset * minute, epoch + (offset + duration) * minute)
        for offset, duration in spans
    )
    expected = []
    for start, end in intervals:
        if expected and start <= expected[-1][1] + 10 * minute:
            session_start, session_end, count = expected.pop()
            expected.append((session_start, max(session_end, end), count + 1))
        else:
            expected.append((start, end, 1))
    schema = "key int, first_time timestamp_ntz, last_time timestamp_ntz, n int"
    intervals_df = make_df(spark, schema, [(1, *interval, 1) for interval in intervals])
    assert (
        collect_sorted(
            merge_sessions(intervals_df, "key", 10 * minute, ["n"]).drop("key")
        )
        == expected
    )
