"""Hadoop file system helpers for small metadata files and temporary directories."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_MAX_FILES_TO_MEASURE = 100


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files, extrapolated from a sample if there are many."""
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    if not files:
        return 0
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    uri_cls = spark._jvm.java.net.URI
    stride = math.ceil(len(files) / _MAX_FILES_TO_MEASURE)
    paths = [path_cls(uri_cls(file)) for file in files[::stride]]
    conf = spark._jsc.hadoopConfiguration()
    sampled_bytes = sum(
        path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths
    )
    return sampled_bytes * len(files) // len(paths)


class Folder:
    """A directory on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._as_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory doesn't exist."""
        if not self._files.exists(self._root):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def contains(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.contains(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def make_temporary(self) -> Folder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"rosterlake-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return Folder(self._spark, f"{self.path}/{name}")

    @contextmanager
    def temporary(self) -> Iterator[Folder]:
        """Yield a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self.make_temporary()
        try:
            yield temp_dir
        finally:
            temp_dir.remove()

    def remove(self) -> None:
        """Delete this directory recursively. Only the code that created it should call this."""
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)

    def _child(self, name: str):
        return self._as_path(self._root, name)
