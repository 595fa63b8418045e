"""Append-only stores for streams. Neither keeps a directory manifest, so per-batch cost does not grow over time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from starmart.operators.portions import repartition_by_row_count
from starmart.session import materialize_as_table
from starmart.sources.files import AtomicFolder
from starmart.sources.warehouse import TableSpec, Warehouse


class Journal:
    """An append-only table partitioned by micro-batch ID, which is exposed as the `batch` column."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self._spark = warehouse.spark
        self._spec = spec
        self._location = f"{warehouse.root}/{spec.path}"
        self._folder = AtomicFolder(self._spark, self._location)

    def add(self, df: DataFrame, batch: int) -> None:
        """Write the batch atomically, or skip it if an earlier attempt already committed it."""
        if not self._folder.has(f"batch={batch}"):
            staging_dir = self._folder.draft_name()
            df.select(*self._spec.schema.names).write.parquet(
                f"{self._location}/{staging_dir}"
            )
            self._folder.reveal(staging_dir, f"batch={batch}")

    def read(self) -> DataFrame:
        schema = f"{self._spec.columns}, batch bigint"
        if self._folder.last_name("batch=*") is None:
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).parquet(self._location)


class SeenTransactions:
    """Tracks the transaction IDs a stream has processed, to drop duplicates no matter how late they arrive.

    Duplicates share a posting time, so the IDs are partitioned by posting `period` (`day`, `week`, `month`,
    `quarter` or `year`), and a batch reads only the partitions its own postings fall in. Choose a period that
    covers a typical batch, and do not change it during the stream's lifetime.
    """

    def __init__(self, warehouse: Warehouse, stream_name: str, period: str):
        self._spark = warehouse.spark
        self._location = f"{warehouse.root}/integration/seen_by_{stream_name}"
        self._folder = AtomicFolder(self._spark, self._location)
        self._column = f"posted_{period}"
        period_start = expr(
            "date(posted_at)"
            if period == "day"
            else f"trunc(date(posted_at), '{period}')"
        )
        self._period = period_start.cast("string").alias(self._column)
        last_partition = self._folder.last_name("posted_*") or f"{self._column}="
        if period not in (
            "day",
            "week",
            "month",
            "quarter",
            "year",
        ) or not last_partition.startswith(f"{self._column}="):
            raise ValueError(
                f"the ids in {self._location} cannot be kept by {period!r}"
            )

    def admit(self, df: DataFrame, batch: int) -> DataFrame:
        """Return the deduplicated transactions not seen in any earlier batch, and record their IDs.

        A replayed batch returns the same transactions. Their IDs are then recorded twice, which is harmless.
        """
        period_counts = dict(df.groupBy(self._period).count().collect())
        partition_names = (f"{self._column}={period}" for period in period_counts)
        new_df = repartition_by_row_count(
            df, "transaction_id", row_count=sum(period_counts.values())
        ).distinct()
        if paths := [
            f"{self._location}/{name}"
            for name in partition_names
            if self._folder.has(name)
        ]:
            seen_df = self._spark.read.schema(
                "transaction_id bigint, batch bigint"
            ).parquet(*paths)
            new_df = new_df.join(
                seen_df.filter(col("batch") < batch), "transaction_id", "left_anti"
            )
        new_df = materialize_as_table(new_df)
        ids_df = new_df.select(
            "transaction_id", lit(batch).cast("bigint").alias("batch"), self._period
        )
        ids_df.hint("rebalance", self._column).write.parquet(
            self._location, "append", self._column
        )
        return new_df
