"""Union and grouping-set aggregation helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_grouping_sets(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate by each level's grouping columns in a single pass.

    The `level` column holds the level name, which distinguishes subtotal nulls from null grouping values.
    """
    columns = list(
        dict.fromkeys(
            column for group_columns in levels.values() for column in group_columns
        )
    )
    when_clauses = []
    for level, group_columns in levels.items():
        grouping_id = sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in group_columns
        )
        when_clauses.append(f"WHEN {grouping_id} THEN '{level}'")
    grouping_sets = df.groupingSets(
        [list(group_columns) for group_columns in levels.values()], *columns
    )
    return grouping_sets.agg(
        expr(f"CASE grouping_id() {' '.join(when_clauses)} END AS level"), *measures
    )
