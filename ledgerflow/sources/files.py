"""Small-file I/O and scratch space on the cluster's shared file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Scratch directories created by this process, keyed by checkpoint root.
_app_scratch_folders: dict[str, str] = {}


class SharedFolder:
    """A directory on any Hadoop-compatible file system, for small files that Spark has no writer for."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _child(self, name: str) -> JavaObject:
        return self._path.suffix(f"/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. Raise `FileExistsError` rather than overwrite an existing file."""
        temp_path = self._child(f"draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(self._child(name).toString())

    def make_child(self, name: str) -> str:
        """Create a subdirectory if it does not exist, and return its path."""
        self._fs.mkdirs(self._child(name))
        return self._child(name).toString()

    def make_temporary_child(self) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"ledgerflow-{uuid.uuid4().hex}"
        path = self.make_child(name)
        self._fs.deleteOnExit(self._child(name))
        return path


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory (`spark.checkpoint.dir`). Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is not None:
        return root
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path that all executors can access for the lifetime of the application."""
    root = checkpoint_root(spark)
    if root not in _app_scratch_folders:
        _app_scratch_folders[root] = SharedFolder(spark, root).make_temporary_child()
    return f"{_app_scratch_folders[root]}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write `df` as Parquet to `path`, which must not already exist."""
    df.write.partitionBy(*partition_by).parquet(path, compression="zstd")


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to shared storage and read it back, so it is computed once and survives executor loss.

    Unlike `DataFrame.checkpoint`, a written table gives the optimizer an accurate size for planning downstream joins.
    A checkpoint inherits its plan's size estimate, which grows without bound across iterative joins.
    """
    path = scratch_folder(df.sparkSession)
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
