"""Parquet-backed warehouse tables that follow the write-audit-publish pattern.

Overwriting Parquet in place loses the table if the job fails midway. Instead, each write goes to a new directory,
and a pointer listing the table's directories is then updated atomically. Readers see either the old or the new
version, never a mix. This module never deletes files and assumes a single writer per table at a time.
"""

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType, VarcharType

from starmart.session import new_scratch_path
from starmart.sources.files import AtomicFolder, AtomicPointer

Audit = Callable[[DataFrame], None]
PeriodFilter = Callable[[int], bool]

# Sentinel for rows with a null period, such as open-ended versions. It sorts after all other periods.
OPEN_PERIOD = 2**31 - 1


def periods_from(start_period: int | None) -> PeriodFilter:
    """Return a filter for periods at or after `start_period`. It matches nothing if `start_period` is None."""
    return lambda period: start_period is not None and period >= start_period


@dataclass(frozen=True)
class TableSpec:
    """The definition of a warehouse table.

    - `columns` is a DDL schema whose `NOT NULL` and `varchar(n)` constraints are enforced by validated loads.
      If omitted, the table takes the schema of the data written to it.
    - `surrogate_key` is the key column generated during loads, and `business_key` is a row's natural key.
    - `partition_by` is a column that readers filter on. Each value gets its own partition directory.
    - `period` applies to merge targets: a SQL expression giving each row's month or year as an integer. The table
      is partitioned by period, and a merge rewrites only the partitions in which it replaces a row.
    """

    path: str
    columns: str | None = None
    surrogate_key: str | None = None
    business_key: tuple[str, ...] = ()
    partition_by: str | None = None
    period: str | None = None

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def quarantine(self) -> "TableSpec":
        return TableSpec(f"quarantine/{self.name}")

    @cached_property
    def declared(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @cached_property
    def schema(self) -> StructType:
        """The declared schema as stored in Parquet: all columns nullable, and `varchar(n)` as `string`."""
        return StructType(
            [
                StructField(
                    f.name,
                    StringType() if isinstance(f.dataType, VarcharType) else f.dataType,
                )
                for f in self.declared
            ]
        )


class Table:
    """A stored table. Extra keyword arguments to a write are published with the data as metadata in `notes`."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.location = f"{root}/{spec.path}"
        self._published = AtomicPointer(spark, f"{self.location}/_published")
        self._folders: list[str] = self._published.value.get("paths", [])
        self.notes: dict = self._published.value.get("notes", {})
        self._rows: DataFrame | None = None

    @property
    def has_files(self) -> bool:
        return bool(self._folders)

    def read(self, period_filter: PeriodFilter | None = None) -> DataFrame:
        """Read the table (empty before its first load). `period_filter` prunes partitions before file listing."""
        if period_filter:
            return self._scan(self._folders_of(period_filter))
        if self._rows is None:
            self._rows = self._scan(self._folders)
        return self._rows

    def periods_of(self, df: DataFrame) -> PeriodFilter:
        """Return a filter for the period partitions that the rows of `df` belong to."""
        return {
            period for (period,) in df.select(self._period()).distinct().collect()
        }.__contains__

    def replace(self, df: DataFrame, audit: Audit | None = None, **notes) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows. Nothing is published if `audit` raises."""
        self._publish(self._write(df), notes, audit)
        return self.read()

    def note(self, **notes) -> None:
        """Update the table's metadata without changing its data."""
        self._publish(self._folders, self.notes | notes)

    def clear(self, **notes) -> None:
        """Truncate the table but keep its metadata."""
        self._publish([], self.notes | notes)

    def append(
        self,
        df: DataFrame,
        batch: int | None = None,
        audit: Audit | None = None,
        **notes,
    ) -> DataFrame:
        """Append `df` and return its rows as stored. Nothing is published if `audit` raises on the resulting table.

        Retrying with the same `batch` ID replaces the output of the previous attempt.
        """
        superseded_dirs = self.notes["batch_folders"] if self._is_repeat(batch) else []
        new_dirs = self._write(df)
        notes |= {} if batch is None else {"batch": batch, "batch_folders": new_dirs}
        self._publish(
            sorted({*self._folders, *new_dirs} - {*superseded_dirs}),
            self.notes | notes,
            audit,
        )
        return self._scan(new_dirs)

    def merge(
        self,
        match_fn: Callable[[DataFrame, str], DataFrame],
        rewrite_fn: Callable[[DataFrame], DataFrame],
        period_filter: PeriodFilter = lambda period: True,
        batch: int | None = None,
        **notes,
    ) -> None:
        """Replace the rows matched by `match_fn` with `rewrite_fn(matched rows)`, which may also insert new rows.

        Only partitions selected by `period_filter` are searched. Merging the same `batch` ID again is a no-op.
        """
        if self._is_repeat(batch):
            return
        affected_dirs = self._folders_of(
            self.periods_of(match_fn(self.read(period_filter), "left_semi"))
        )
        target_df = self._scan(affected_dirs)
        rewritten_df = self._as_declared(rewrite_fn(match_fn(target_df, "left_semi")))
        new_dirs = self._write(
            match_fn(target_df, "left_anti").unionByName(rewritten_df)
        )
        self._publish(
            sorted({*self._folders, *new_dirs} - {*affected_dirs}),
            self.notes | notes | {"batch": batch},
        )

    def _is_repeat(self, batch: int | None) -> bool:
        last_batch = self.notes.get("batch")
        if batch is None or last_batch is None:
            return False
        if batch < last_batch:
            raise ValueError(
                f"{self.location} is at batch {last_batch}, not {batch}; was a stream's progress lost?"
            )
        return batch == last_batch

    def _period(self) -> Column:
        return expr(f"nvl({self.spec.period}, {OPEN_PERIOD})")

    def _folders_of(self, period_filter: PeriodFilter) -> list[str]:
        return [
            data_dir
            for data_dir in self._folders
            if period_filter(int(data_dir.rpartition("/_period=")[2]))
        ]

    def _scan(self, data_dirs: list[str]) -> DataFrame:
        paths = [f"{self.location}/{data_dir}" for data_dir in data_dirs]
        if not self.spec.columns:
            if not paths:
                raise FileNotFoundError(f"{self.location} has not been written yet")
            return self.spark.read.parquet(*paths)
        if not paths:
            null_exprs = (
                f"cast(null AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.spec.schema
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        reader = self.spark.read.schema(self.spec.schema).option(
            "basePath", self.location
        )
        return reader.parquet(*paths).selectExpr(*self.spec.schema.names)

    def _as_declared(self, df: DataFrame) -> DataFrame:
        if not self.spec.columns:
            return df
        return df.selectExpr(
            *(
                f"cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.spec.schema
            )
        )

    def _write(self, df: DataFrame) -> list[str]:
        df = self._as_declared(df)
        partition_col = self.spec.partition_by
        if self.spec.period:
            partition_col = "_period"
            df = (
                df.withColumn(partition_col, self._period())
                .hint("rebalance", partition_col)
                .sortWithinPartitions(partition_col, df.columns[0])
            )
        write_dir = f"write={self._published.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(f"{self.location}/{write_dir}", partitionBy=partition_col)
        if not self.spec.period:
            return [write_dir]
        return [
            f"{write_dir}/{period}"
            for period in AtomicFolder(
                self.spark, f"{self.location}/{write_dir}"
            ).names("_period=*")
        ]

    def _publish(
        self, data_dirs: list[str], notes: dict, audit: Audit | None = None
    ) -> None:
        df = None
        if audit:
            audit(df := self._scan(data_dirs))
        self._published.set({"paths": data_dirs, "notes": notes})
        self._folders, self.notes, self._rows = data_dirs, notes, df


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under one root directory."""

    spark: SparkSession
    root: str
    _editions: dict[str, str] | None = field(default=None, kw_only=True)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse for trial runs in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        """Return the currently published version of the table."""
        return Table(
            self.spark, self.root + self.pinned()._editions.get(spec.path, ""), spec
        )

    def quarantine(self, spec: TableSpec) -> Table:
        """Return the quarantine table for `spec`, which holds rejected rows with their original values."""
        return self.table(spec.quarantine)

    def report(self, name: str) -> Table:
        """Return the table that stores the named query result."""
        return self.table(TableSpec(f"report/{name}"))

    def replace_together(
        self, specs: Iterable[TableSpec], load_fn: Callable[["Warehouse"], object]
    ) -> None:
        """Run `load_fn` on an empty warehouse, then atomically swap in these tables and their quarantine tables."""
        pointer = AtomicPointer(self.spark, f"{self.root}/_editions")
        edition_dir = f"/editions/{uuid.uuid4().hex}"
        load_fn(Warehouse(self.spark, self.root + edition_dir))
        pointer.set(
            pointer.value
            | {
                target.path: edition_dir
                for spec in specs
                for target in (spec, spec.quarantine)
            }
        )

    def pinned(self) -> "Warehouse":
        """Return a view of this warehouse that ignores later `replace_together` calls, for multi-table reads."""
        if self._editions is not None:
            return self
        return replace(
            self, _editions=AtomicPointer(self.spark, f"{self.root}/_editions").value
        )
