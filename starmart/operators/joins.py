"""Joins that handle data skew caused by hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from starmart.operators.skew import find_hot_keys, is_broadcastable


def join_null_safe(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality. Use when `df` has no hot keys or `lookup` is broadcast."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_aggregates(
    df: DataFrame,
    aggregates: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join to `aggregates`, which has one row per key, like `join_salted` but with null-safe equality."""
    if is_broadcastable(df if like is None else like) or is_broadcastable(aggregates):
        return join_null_safe(df, aggregates, keys, how)
    return join_null_safe(*salt_join_inputs(df, aggregates, keys, like), how).drop(
        "_salt"
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys (including null) to spread them across tasks.

    Salting is skipped if `df` is small, or if `lookup` can be broadcast to avoid a shuffle. Otherwise hot keys are
    detected eagerly. Pass `like` to detect them in a cheaper DataFrame with a similar key distribution.
    """
    if is_broadcastable(df if like is None else like) or is_broadcastable(lookup):
        return df.join(lookup, list(keys), how)
    df, lookup, salted_keys = salt_join_inputs(df, lookup, keys, like)
    return df.join(lookup, salted_keys, how).drop("_salt")


def match_on_keys(
    keys: Sequence[str], changes: DataFrame, pruning_filter: Column | None = None
) -> Callable[[DataFrame, str], DataFrame]:
    """Build a merge matcher that joins target rows to `changes` on `keys`, handling skewed keys.

    `pruning_filter` is a predicate with literal bounds that must hold for every key in `changes`. The semi join
    pushes it down to the scan to skip Parquet row groups outside the bounds.
    """

    def match_rows(target: DataFrame, how: str) -> DataFrame:
        can_prune = how == "left_semi" and pruning_filter is not None
        return join_salted(
            target.filter(pruning_filter) if can_prune else target, changes, keys, how
        )

    return match_rows


def match_on_condition(
    condition: str, changes: DataFrame
) -> Callable[[DataFrame, str], DataFrame]:
    """Build a merge matcher that joins target rows to `changes` on a SQL `condition`."""
    return lambda target, how: target.join(changes, expr(condition), how)


def salt_join_inputs(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a salted join and their join keys. Lookup rows for hot keys are replicated per salt.

    The salt is derived from the row's source partition ID. This spreads even identical rows and, unlike a random
    salt, is deterministic when tasks are retried after an executor is lost.
    """
    hot_keys = find_hot_keys(df if like is None else like, keys)
    if hot_keys is None:
        return df, lookup, list(keys)

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
        with_salt_counts = side.withColumn("_key_hash", key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return with_salt_counts.withColumn("_salt", expr(salt_expr)).drop(
            "_key_hash", "_parts"
        )

    replicated_lookup = add_salt(lookup, "explode(sequence(0L, nvl(_parts, 1) - 1))")
    return (
        add_salt(df, "spark_partition_id() % nvl(_parts, 1)"),
        replicated_lookup,
        [*keys, "_salt"],
    )
