"""Partition sizing by row count, so that per-task memory does not grow with the table.

Adaptive query execution sizes partitions by compressed bytes, but a row takes over ten times as much space in a hash
table. It also never gives an aggregate or window more tasks than the session's shuffle partition count.
"""

from pyspark.sql import DataFrame, SparkSession

# Session config key for the approximate number of rows that one task should hold in memory.
ROWS_PER_TASK = "spark.starmart.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000
# Compressed on-disk size of a narrow row. Wider rows count as several, which reflects their higher memory use.
_STORED_BYTES_PER_ROW = 16
_UNKNOWN_SIZE = 2**63 - 1


def get_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions needed for `row_count` rows at `ROWS_PER_TASK` rows each."""
    return -(
        -row_count // int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))
    )


def repartition_by_row_count(
    df: DataFrame, *keys: str, row_count: int | None = None
) -> DataFrame:
    """Hash-partition `df` by `keys` with about `ROWS_PER_TASK` rows per partition, unless it fits in a single one.

    A subsequent aggregate, window or join on these keys needs no further shuffle. If `row_count` is omitted, it is
    estimated from the size of the source tables. It affects only the partitioning, never the result.
    """
    spark = df.sparkSession
    num_partitions = get_partition_count(
        spark, estimate_row_count(df) if row_count is None else row_count
    )
    return (
        df
        if num_partitions <= 1
        else df.repartition(
            max(num_partitions, spark.sparkContext.defaultParallelism), *keys
        )
    )


def estimate_row_count(df: DataFrame) -> int:
    """Estimate the row count of `df` from the size of its source tables.

    Spark estimates a join's size as the product of its inputs, and checkpoints and caches retain that estimate,
    so plans that read from them fall back to an exact count.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    relations = [leaves.apply(i) for i in range(leaves.size())]
    size_bytes = sum(relation.stats().sizeInBytes() for relation in relations)
    if size_bytes >= _UNKNOWN_SIZE or any(
        relation.nodeName() in ("LogicalRDD", "InMemoryRelation")
        for relation in relations
    ):
        return df.count()
    return size_bytes // _STORED_BYTES_PER_ROW
