"""Directories and small control files on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession


class AtomicFolder:
    """A directory whose entries are created atomically and are immutable."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, if any, without fetching the others."""
        statuses = self._matches(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Atomically create a text file; fail if it already exists."""
        temp_name = self.draft_name()
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.reveal(temp_name, name)

    @staticmethod
    def draft_name() -> str:
        """Return a unique temporary name that is hidden from readers."""
        return f".{uuid.uuid4().hex}.draft"

    def reveal(self, temp_name: str, name: str) -> None:
        """Commit a temporary entry by renaming it to `name`; fail if the target already exists."""
        if self.has(name) or not self._files.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(self._child(name).toString())

    def _matches(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []

    def _child(self, name: str):
        return self._path_class(self._path, name)


class AtomicPointer:
    """A small, versioned JSON `value` that is updated atomically.

    Uses optimistic concurrency control: if two writers start from the same version, the second fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = AtomicFolder(spark, path)
        latest_file = self._folder.last_name("*.json")
        self.version = int(latest_file.removesuffix(".json")) if latest_file else 0
        self.value: dict = (
            json.loads(self._folder.read(latest_file)) if latest_file else {}
        )

    def set(self, value: dict) -> None:
        self._folder.create(f"{self.version + 1:08d}.json", json.dumps(value))
        self.version, self.value = self.version + 1, value
