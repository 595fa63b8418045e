"""Primary and foreign key checks."""

from collections.abc import Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, expr, lit, size, when

from starmart.functions.time import format_timestamp
from starmart.operators.reshape import union_by_name

_MAX_ERROR_EXAMPLES = 5


class IntegrityError(Exception):
    """Raised when a table violates a constraint and must not be published."""


def find_primary_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one `repeated` row per duplicate key and a single `null_key` row for all keys containing a null.

    `key_text` is the key's values joined with `|`, and `row_count` is the number of affected rows.
    """
    has_null = " OR ".join(f"{column} IS NULL" for column in key)
    dtypes = dict(rows.dtypes)
    key_parts = (
        format_timestamp(c) if dtypes[c] == "timestamp_ntz" else col(c).cast("string")
        for c in key
    )
    return (
        rows.selectExpr(
            *(f"if({has_null}, null, {column}) AS {column}" for column in key)
        )
        .groupBy(*key)
        .agg(expr("count(*) AS row_count"))
        .filter(f"row_count > 1 OR {has_null}")
        .select(
            expr(f"if({has_null}, 'null_key', 'repeated') AS problem"),
            when(~expr(has_null), concat_ws("|", *key_parts)).alias("key_text"),
            "row_count",
        )
    )


def find_foreign_key_violations(
    rows: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the foreign key values missing from the first column of their parent table, with their row counts.

    The foreign key columns must share a type. They are aggregated in one scan before the join, so a hot key is
    joined as a single row. Nulls are not violations.
    """
    child_key_counts = (
        rows.unpivot([], list(parents), "column_name", "missing_id")
        .filter("missing_id IS NOT NULL")
        .groupBy("column_name", "missing_id")
        .agg(expr("count(*) AS row_count"))
    )
    parent_keys = union_by_name(
        parent.selectExpr(
            f"'{column}' AS column_name", f"{parent.columns[0]} AS missing_id"
        )
        for column, parent in parents.items()
    )
    return child_key_counts.join(
        parent_keys, ["column_name", "missing_id"], "left_anti"
    )


def find_key_violations(
    rows: DataFrame,
    unique_keys: Sequence[Sequence[str]],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Check multiple unique and foreign keys on integer and date columns in a single scan and shuffle.

    Returns the `columns` and `value` of each key that is duplicated, null or missing from its parent's first column.
    """
    keys = [*unique_keys, *([column] for column in parents)]
    part_cols = [f"part_{i}" for i in range(max(map(len, keys)))]

    def build_key_struct(df: DataFrame, key_index: int, columns: Sequence[str]) -> str:
        dtypes = dict(df.dtypes)
        values = (
            f"unix_date({column})" if dtypes[column] == "date" else column
            for column in columns
        )
        fields = (
            f"bigint({value}) AS {part}"
            for part, value in zip_longest(part_cols, values, fillvalue=0)
        )
        return f"struct({key_index} AS key, {', '.join(fields)})"

    key_structs = ", ".join(
        build_key_struct(rows, key_index, key) for key_index, key in enumerate(keys)
    )
    parent_keys = (
        parent.selectExpr(
            f"inline(array({build_key_struct(parent, key_index, parent.columns[:1])}))"
        )
        for key_index, parent in enumerate(parents.values(), len(unique_keys))
    )
    columns = lit([list(key) for key in keys])[col("key")]
    return (
        union_by_name(
            [
                rows.selectExpr(f"inline(array({key_structs}))", "1 AS row_count"),
                *parent_keys,
            ]
        )
        .groupBy("key", *part_cols)
        .agg(
            expr("count(row_count) AS row_count"),
            expr("count(*) > count(row_count) AS has_parent"),
        )
        .filter(
            f"({' & '.join(part_cols)}) IS NULL OR if(key < {len(unique_keys)}, row_count > 1, NOT has_parent)"
        )
        .select(
            columns.alias("columns"),
            F.slice(array(*part_cols), 1, size(columns)).alias("value"),
            "row_count",
        )
    )


def assert_no_violations(violations: DataFrame, constraint: str) -> None:
    """Raise `IntegrityError`, with a few examples, if there are any violations."""
    examples = violations.take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise IntegrityError(
            f"{constraint} is violated, for example by {[row.asDict() for row in examples]}"
        )


def require_primary_key(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise `IntegrityError` if `key` has duplicate or null values."""
    assert_no_violations(
        find_primary_key_violations(rows, key), f"primary key ({', '.join(key)})"
    )
