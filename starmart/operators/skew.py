"""Hot key detection for skewed data. Detected keys affect only partitioning, never results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, ceil, col, expr, xxhash64

from starmart.session import materialize_as_table

# Session config key: the minimum row count at which a key is worth splitting across tasks.
HOT_KEY_ROWS = "spark.starmart.busyKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_PARTS_PER_TASK = 10


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        threshold >= 0
        and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], unique_by: Sequence[str] = ()
) -> DataFrame | None:
    """Sample `df` for keys with at least `HOT_KEY_ROWS` rows and at least a tenth of an average task's rows.

    Returns `_key_hash` (`xxhash64` of the keys) and `_parts` (the key's size in tenths of a task), or None if no key
    is hot. With ten parts per shuffle partition, the result is bounded and gets a broadcast hint. Pass `unique_by`
    (columns unique within a key) to sample by hash, which Spark can push down through deduplication to the scan.
    """
    conf = df.sparkSession.conf
    min_rows = int(conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))
    sample_step = max(1, min_rows // _SAMPLED_ROWS_PER_HOT_KEY)
    sample = (
        df.filter(xxhash64(*keys, *unique_by) % sample_step == 0)
        if unique_by
        else df.sample(1 / sample_step, 0)
    )
    observation = Observation()
    counts = sample.groupBy(xxhash64(*keys).alias("_key_hash")).count()
    counts = counts.observe(
        observation,
        expr("nvl(sum(count), 0) AS total"),
        expr("nvl(max(count), 0) AS largest"),
    )
    candidates = materialize_as_table(
        counts.filter(f"count * {sample_step} >= {min_rows}")
    )

    part_size = observation.get["total"] / (
        _PARTS_PER_TASK * int(conf.get("spark.sql.shuffle.partitions"))
    )
    if observation.get["largest"] < max(part_size, min_rows / sample_step):
        return None
    num_parts = col("count") / part_size
    return broadcast(
        candidates.filter(num_parts >= 1).select(
            "_key_hash", ceil(num_parts).alias("_parts")
        )
    )
