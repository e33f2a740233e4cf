"""File operations missing from the DataFrame API, for any Hadoop file system available to the session."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._here = self._to_path(self.path)
        self._fs = self._here.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names that start with `prefix`, or an empty list if the directory is missing."""
        return [entry.getPath().getName() for entry in self._entries(prefix)]

    def last_name(self, prefix: str) -> str | None:
        """Return the last of `names`, if any, without fetching all the others from the JVM."""
        entries = self._entries(prefix)
        return entries[-1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._to_path(self._here, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._to_path(self._here, f".{uuid.uuid4().hex}")
        target_path = self._to_path(self._here, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _entries(self, prefix: str) -> Sequence:
        return self._fs.globStatus(self._to_path(self._here, f"{prefix}*")) or []


class TemporaryFolder(Folder):
    """A new, uniquely named directory under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._here)
        self._fs.deleteOnExit(self._here)

    def remove(self) -> None:
        self._fs.delete(self._here, True)
        self._fs.cancelDeleteOnExit(self._here)
