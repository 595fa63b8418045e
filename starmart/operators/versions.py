"""Operators for type 2 slowly changing dimensions (SCD2).

A version is valid in `[valid_from, valid_to)`. A member's latest version is open-ended: its `valid_to` is null.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, struct

from starmart.functions.time import timestamp_ntz_literal
from starmart.operators.joins import match_on_condition
from starmart.operators.keyed_loads import get_max_surrogate_key
from starmart.operators.numbering import number_rows
from starmart.operators.reshape import union_by_name
from starmart.operators.timeline import Timeline
from starmart.sources.warehouse import Table, periods_from


def with_valid_to(versions: DataFrame, business_key: str) -> DataFrame:
    """Set each version's `valid_to` to the next `valid_from` for the same business key."""
    timeline = Timeline([business_key], "valid_from")
    with_next = timeline.with_columns(versions, valid_to=timeline.next("valid_from"))
    return with_next.withColumn("valid_to", col("valid_to.valid_from"))


def join_valid_version(
    df: DataFrame, versions: DataFrame, key: str, time_column: str
) -> DataFrame:
    """As-of join on `key`: add a `version` struct with the latest version starting at or before `time_column`.

    The struct is null if no version matches, or if `versions` has a `valid_to` and the match has expired. Rows and
    versions are sorted together and versions are forward-filled, so the cost is one sort regardless of version skew.
    """
    starts = versions.dropna(subset=[key, "valid_from"]).select(
        key,
        col("valid_from").alias(time_column),
        struct(*versions.drop(key).columns).alias("_starting"),
    )
    # Versions sort first on equal timestamps. Ordering the rest by source partition lets even duplicates span slices.
    events = union_by_name(
        [
            starts.withColumn("_origin", lit(-1)),
            df.withColumn("_origin", spark_partition_id()),
        ]
    )
    timeline = Timeline([key], time_column, ties=["_origin"], unique=False)
    filled_df = timeline.with_columns(
        events, version=timeline.latest("_starting")
    ).filter("_origin >= 0")
    is_expired = (
        f"{time_column} >= version.valid_to"
        if "valid_to" in versions.columns
        else "false"
    )
    return filled_df.selectExpr(
        *df.columns, f"if({is_expired}, null, version) AS version"
    )


def merge_versions(
    dimension: Table,
    versions: DataFrame,
    business_key: str,
    since: datetime | None = None,
) -> None:
    """Insert new `versions` (one row per version) and shorten the validity periods they fall into.

    New versions get the next surrogate keys, ordered by `valid_from`, then business key; existing keys never change.
    Versions may arrive out of order. The table's period must be the year of `valid_to`; years before `since`, which
    defaults to the earliest `valid_from` in `versions`, are pruned.
    """
    max_key = get_max_surrogate_key(dimension)
    if since is None and dimension.has_files:
        since = versions.agg(F.min("valid_from")).first()[0]
    period_filter = periods_from(since and since.year)
    existing_df = dimension.read(period_filter).filter(
        col("valid_from") >= timestamp_ntz_literal(since)
    )
    unmatched_df = versions.join(existing_df, [business_key, "valid_from"], "left_anti")
    new_df, count = number_rows(
        unmatched_df,
        dimension.spec.surrogate_key,
        ["valid_from", business_key],
        start=max_key + 1,
    )
    if not count:
        return
    earliest_starts = new_df.groupBy(col(business_key).alias("_member")).agg(
        expr("min(valid_from) AS _since")
    )
    dimension.merge(
        match_on_condition(
            f"{business_key} = _member AND (valid_to IS NULL OR valid_to > _since)",
            earliest_starts,
        ),
        lambda matched_df: with_valid_to(
            matched_df.drop("valid_to").unionByName(new_df), business_key
        ),
        period_filter,
        highest_key=max_key + count,
    )
