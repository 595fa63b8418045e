"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.sources.raw import SCHEMAS

parse_ts = datetime.fromisoformat


def make_arrow_table(ddl: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in rows], schema
    )


def make_df(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Build a DataFrame. `ddl` is either a DDL schema string or the name of a source table whose schema is used."""
    ddl = SCHEMAS.get(ddl, ddl)
    return spark.createDataFrame(make_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def write_sources(source_dir: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write all source tables to `source_dir` as Parquet. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def run_sql(source_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def collect_sorted(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sort_rows(zip(*values))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a small tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the final stage of `df`, largest first."""
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    return sorted(
        partition_ids.value_counts().field("counts").to_pylist(), reverse=True
    )


def corrupt_files(root: str, dir_pattern: str, but: str | None = None) -> int:
    """Corrupt the Parquet files in matching directories so that reads fail, and return the file count.

    Directories whose name contains `but` are skipped.
    """
    files = [
        file
        for file in Path(root).rglob(f"{dir_pattern}/*.parquet")
        if not but or but not in file.parent.name
    ]
    for file in files:
        file.write_bytes(b"not Parquet")
    return len(files)
