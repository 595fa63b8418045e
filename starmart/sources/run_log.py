"""Run log that records completed incremental loads and tracks each table's high-water mark."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from starmart.functions.time import in_window, timestamp_ntz_literal
from starmart.sources.warehouse import TableSpec, Warehouse

RUN_LOG = TableSpec(
    "integration/run_log",
    """lineage_key bigint, table_name string, previous_cutoff timestamp_ntz, cutoff_time timestamp_ntz,
    staged_rows bigint, table_rows bigint""",
)


class RowCounts(NamedTuple):
    """The number of rows merged by a load and the table's total row count afterwards."""

    staged_rows: int
    table_rows: int


class Run(NamedTuple):
    """An incremental load of one table, covering the changes in `(previous_cutoff, cutoff]`."""

    lineage_key: int
    table_name: str
    previous_cutoff: datetime | None
    cutoff: datetime

    def covers(self, column: str) -> Column:
        """Return a predicate that is true when the timestamp in `column` is within this run's load window."""
        return in_window(column, self.previous_cutoff, self.cutoff)

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the `lineage_key` column, which links each row to this run's log entry."""
        return df.selectExpr("*", f"{self.lineage_key}L AS lineage_key")

    def count_rows(self, target_df: DataFrame) -> RowCounts:
        """Return the number of rows with this run's lineage key, across all attempts, and the total row count."""
        return RowCounts(
            *target_df.selectExpr(
                f"count_if(lineage_key = {self.lineage_key})", "count(*)"
            ).first()
        )


class RunLog:
    """Tracks incremental loads. A load is logged only after its table is published, so a failed one can be rerun.

    Each table's latest cutoff and lineage key are also kept in the log's metadata, so starting a run needs no scan.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def entries(self) -> DataFrame:
        """Return one row per completed load."""
        return self._warehouse.table(RUN_LOG).read()

    def last_cutoff(self, table_name: str) -> datetime | None:
        """Return the cutoff of the table's latest completed load, or None if there is none."""
        cutoff_iso = (
            self._warehouse.table(RUN_LOG).notes.get("cutoffs", {}).get(table_name)
        )
        return cutoff_iso and datetime.fromisoformat(cutoff_iso)

    def begin(self, table_name: str, cutoff: datetime) -> Run | None:
        """Start the table's next run, or return None if it is already loaded through `cutoff`.

        A failed run may already have written rows with its lineage key, so the key stays reserved for the retry.
        """
        previous_cutoff = self.last_cutoff(table_name)
        if previous_cutoff is not None and cutoff <= previous_cutoff:
            return None
        log_table = self._warehouse.table(RUN_LOG)
        reserved_keys = log_table.notes.get("reserved_keys", {})
        if table_name not in reserved_keys:
            lineage_key = log_table.notes.get("highest_key", 0) + 1
            log_table.note(
                highest_key=lineage_key,
                reserved_keys=reserved_keys | {table_name: lineage_key},
            )
        return Run(
            log_table.notes["reserved_keys"][table_name],
            table_name,
            previous_cutoff,
            cutoff,
        )

    def complete(self, run: Run, row_counts: RowCounts) -> None:
        """Append the run's log entry and advance the table's high-water mark to the run's cutoff."""
        entry_df = self._warehouse.spark.range(1, numPartitions=1).select(
            lit(run.lineage_key),
            lit(run.table_name),
            timestamp_ntz_literal(run.previous_cutoff),
            timestamp_ntz_literal(run.cutoff),
            *map(lit, row_counts),
        )
        log_table = self._warehouse.table(RUN_LOG)
        log_table.append(
            entry_df.toDF(*RUN_LOG.schema.names),
            cutoffs=log_table.notes.get("cutoffs", {})
            | {run.table_name: run.cutoff.isoformat()},
            reserved_keys={
                name: key
                for name, key in log_table.notes["reserved_keys"].items()
                if name != run.table_name
            },
        )

    def run(
        self, table_name: str, cutoff: datetime, load_fn: Callable[[Run], RowCounts]
    ) -> None:
        """Load a table through `cutoff` and log the run. Do nothing if the table is already up to date."""
        run = self.begin(table_name, cutoff)
        if run is not None:
            self.complete(run, load_fn(run))
