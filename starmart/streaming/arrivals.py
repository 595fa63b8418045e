"""File stream sources and `foreachBatch` writers for micro-batch loads."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starmart.session import passing_steps
from starmart.sources.raw import SCHEMAS
from starmart.sources.warehouse import Warehouse


def read_source_stream(
    spark: SparkSession,
    table_name: str,
    input_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a raw table from the Parquet files that arrive in `input_dir` or its subdirectories."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    load_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls `load_fn` with each micro-batch and its ID. The caller sets a trigger and starts it.

    The checkpoint is stored inside the warehouse because it must stay in sync with the last batch IDs recorded
    by the tables. After a failure, Spark replays the last batch with the same ID.
    A batch's intermediate tables are dropped when it finishes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with passing_steps(warehouse.spark):
            load_fn(batch_df, batch_id)

    checkpoint_dir = f"{warehouse.root}/integration/stream_progress/{job_name}"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(process_batch)
