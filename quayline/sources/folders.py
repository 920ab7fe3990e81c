"""Directory utilities for the cluster's shared storage."""

import tempfile
import uuid

from pyspark.sql import SparkSession


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Name an unused folder below ``spark.checkpoint.dir``, grouped by application for retention.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayline-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/quayline-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


class Folder:
    """A directory accessed through the Hadoop FileSystem API, so paths resolve as they do in Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(root).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def find(self, pattern: str) -> list[str]:
        """Return the full paths of entries matching a glob pattern, sorted by name."""
        matches = self._fs.globStatus(self._child(pattern)) or []
        return [status.getPath().toString() for status in matches]

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last entry matching a glob pattern, or None if nothing matches."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. An existing file is never overwritten."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        destination = self._child(new_name)
        if self._fs.exists(destination) or not self._fs.rename(
            self._child(name), destination
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers must pass only names they generated in the current run."""
        self._fs.delete(self._child(name), True)
