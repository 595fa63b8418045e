"""Spark session configuration, shared scratch space and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

# These settings affect only performance and cleanup, never results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, Spark records only average block sizes above 2000 partitions, which hides partition skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Avoid launching a Spark job just to list ten years of monthly partitions.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_TASKS_PER_CORE = 4
_step_folders: ContextVar[list[str]] = ContextVar("step_folders")


def build_session(
    app_name: str = "starmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration, extended or overridden by `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate results, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the result is computed once and survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, so downstream joins are planned with accurate size statistics.

    Use this in iterative algorithms: a checkpoint keeps its plan's size estimate, which every self-join would square.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    _step_folders.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[None]:
    """Track the directories that `materialize_as_table` creates in this context and delete them on exit."""
    temp_dirs: list[str] = []
    token = _step_folders.set(temp_dirs)
    try:
        yield
    finally:
        _step_folders.reset(token)
        for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), temp_dirs):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def write_and_count(
    write_fn: Callable[[DataFrame], DataFrame], rows: DataFrame
) -> tuple[DataFrame, int]:
    """Return the result of `write_fn(rows)` and the row count, observed during the write to avoid an extra job."""
    observation = Observation()
    return (
        write_fn(rows.observe(observation, count("*").alias("rows"))),
        observation.get["rows"],
    )


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition `rows` into enough partitions to use every core, for compute-heavy work on small inputs.

    Adaptive query execution sizes partitions by bytes and would otherwise coalesce them into a few tasks.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        min(
            shuffle_partitions, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        ),
        *keys,
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small jobs do not leave the cluster idle.

    Returns their results in order. If a step fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
