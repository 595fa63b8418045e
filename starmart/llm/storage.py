"""Access binary files from Spark tasks on shared file systems supported by Arrow (mounts, HDFS, S3, GCS)."""

import re

from pyarrow import fs
from pyspark.sql import SparkSession


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path` as Spark resolves it, so that all tasks use the same location."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
    )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
