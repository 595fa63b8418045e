import re
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.operators.joins import join_aggregates, join_null_safe, join_salted
from starmart.operators.skew import HOT_KEY_ROWS
from starmart.operators.versions import join_valid_version
from starmart.orders.revisions import get_latest_revision_lines
from tests.support import (
    parse_ts,
    get_executed_plan,
    make_df,
    sort_rows,
    collect_sorted,
    get_partition_sizes,
)

NUM_TASKS = 16
MICROSECOND = timedelta(microseconds=1)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a DataFrame with a third of its rows on one key, in a session with lowered AQE skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    df = session.range(150_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS order_id",
        "timestamp_ntz '2024-01-01' AS last_modified_when",
        "md5(string(id)) AS text",
    )
    return df.checkpoint()


def test_join_aggregates_matches_null_keys(spark):
    df = make_df(spark, "key int", [(None,), (None,), (0,)])
    assert collect_sorted(join_aggregates(df, df.groupBy("key").count(), ["key"])) == [
        (None, 2),
        (None, 2),
        (0, 1),
    ]


def test_null_safe_join_to_aggregate_supports_aqe_skew_splitting(lopsided):
    joined = join_null_safe(
        lopsided, lopsided.groupBy("order_id").count(), ["order_id"]
    )
    assert "skew=true" in get_executed_plan(joined.agg(F.max(F.hash("*"))))


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with automatic broadcast joins and AQE (skew splitting and coalescing) disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(NUM_TASKS))
    session.conf.set(HOT_KEY_ROWS, "2000")
    return session


def test_latest_revision_avoids_skew_for_large_order_with_identical_lines(unaided):
    lines = unaided.range(60_000, numPartitions=100).selectExpr(
        "if(id % 3 = 0, 0, id) AS order_id",
        "timestamp_ntz '2024-01-01' AS last_modified_when",
    )
    sizes = get_partition_sizes(get_latest_revision_lines(lines))
    assert sum(sizes) == 60_000 and sizes[0] < 1.5 * 60_000 / NUM_TASKS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_and_null_keys(unaided, how):
    df = unaided.range(30_000, numPartitions=60).selectExpr(
        "array(null, 2, id)[int(id % 3)] AS key", "id"
    )
    lookup = unaided.range(0, 30_000, 2).selectExpr("int(id) AS key", "-id AS value")
    joined = join_salted(df, lookup, ["key"], how)
    assert collect_sorted(joined) == collect_sorted(df.join(lookup, "key", how))
    assert get_partition_sizes(joined)[0] < 2 * 30_000 / NUM_TASKS


@pytest.mark.parametrize("busy_key", ["null", "7"])
def test_join_aggregates_avoids_skew_for_hot_key(unaided, busy_key):
    df = unaided.range(30_000, numPartitions=60).selectExpr(
        f"if(id % 3 = 0, {busy_key}, -id) AS key", "id"
    )
    joined = join_aggregates(df, df.groupBy("key").count(), ["key"])
    assert joined.columns == ["key", "id", "count"]
    assert collect_sorted(joined, "id", "count") == [
        (n, 1 if n % 3 else 10_000) for n in range(30_000)
    ]
    assert get_partition_sizes(joined)[0] < 2 * 30_000 / NUM_TASKS


def test_connected_components_avoids_skew_for_large_component(unaided):
    edges = unaided.range(20_000, numPartitions=40).selectExpr(
        "id AS a", "if(id % 2 = 0, -2, -id) AS b"
    )
    labels = connected_components(edges)
    assert Counter(Counter(collect_sorted(labels, "component")).values()) == {
        10_001: 1,
        2: 10_000,
    }
    assert get_partition_sizes(labels)[0] < 10_000 / 2


def test_point_in_time_join_uses_balanced_sort_for_clustered_history_with_outlier(
    unaided,
):
    def make_timestamped_df(count: int, seconds_expr: str, column: str):
        time = f"timestamp_ntz '2024-06-01' + make_dt_interval(0, 0, 0, {seconds_expr})"
        return (
            unaided.range(count, numPartitions=40)
            .selectExpr("1 AS item", "id", f"{time} AS {column}")
            .checkpoint()
        )

    versions = make_timestamped_df(
        20_000, "if(id = 0, -80000000, id * 0.18)", "valid_from"
    )
    lines = make_timestamped_df(200_000, "if(id % 3 = 0, 9, id * 0.018)", "time")
    joined = join_valid_version(lines, versions, "item", "time")
    sizes = get_partition_sizes(
        joined.filter("version.id = if(id % 3 = 0, 50, id div 10)")
    )
    assert sum(sizes) == 200_000 and sizes[0] < 1.5 * 200_000 / NUM_TASKS
    # Rows do not fan out across versions: the only joins attach one row per hot key or slice.
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin|NestedLoop|Cartesian",
        get_executed_plan(joined.filter("id < 0")),
    )


def test_point_in_time_join_selects_version_valid_at_row_timestamp(strained):
    start = parse_ts("2024-03-10")
    histories = {
        1: [
            parse_ts("1900-01-01"),
            *(start + timedelta(minutes=n * n) for n in range(60)),
            start + MICROSECOND,
        ],
        2: [start + n * MICROSECOND for n in range(40)],
        3: [start, start + timedelta(days=1)],
    }
    versions = [
        (key, *period)
        for key, times in histories.items()
        for period in pairwise([*sorted(times), None])
    ]
    versions.append((4, start, start + timedelta(hours=1)))
    boundaries = [
        valid_from + n * MICROSECOND for _, valid_from, _ in versions for n in (-1, 0)
    ]
    rows = [
        (key, time)
        for key in (None, 1, 2, 3, 4, 5)
        for time in [None, parse_ts("1800-01-01"), parse_ts("2100-01-01"), *boundaries]
    ]

    def find_valid_from(key, time):
        periods = (
            period for version_key, *period in versions if version_key == key and time
        )
        return next(
            (
                from_ts
                for from_ts, to_ts in periods
                if from_ts <= time < (to_ts or datetime.max)
            ),
            None,
        )

    joined = join_valid_version(
        make_df(strained, "key int, time timestamp_ntz", rows),
        make_df(
            strained,
            "key int, valid_from timestamp_ntz, valid_to timestamp_ntz",
            versions,
        ),
        "key",
        "time",
    )
    expected = sort_rows((*row, find_valid_from(*row)) for row in rows)
    assert (
        collect_sorted(joined.select("key", "time", "version.valid_from")) == expected
    )
