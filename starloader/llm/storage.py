"""Data that a job writes once and reads again, in the session's shared folder."""

from __future__ import annotations

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from starloader.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage in a way that survives lost executors, and gives the
    planner the true size of the data, so that it broadcasts only what is small.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder that driver and workers reach through ``pyarrow.fs``."""
    uri = scratch_path(spark, name)
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path, recursive=True)
    return uri


def open_for_reading(uri: str) -> pa.NativeFile:
    """Open a file; one on a mounted file system is mapped into memory instead of read."""
    system, path = fs.FileSystem.from_uri(uri)
    return pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)


class NewFile:
    """A file that appears under its name only when it is complete, so that a repeated task replaces it whole."""

    def __init__(self, uri: str, attempt: int):
        self.system, self.path = fs.FileSystem.from_uri(uri)
        self.partial = f"{self.path}.attempt-{attempt}"
        self.stream = self.system.open_output_stream(self.partial)

    def close(self) -> None:
        self.stream.close()
        self.system.move(self.partial, self.path)


def mounted(uri: str) -> str:
    """The path of a shared folder on a mounted file system, where workers can map files into memory."""
    system, path = fs.FileSystem.from_uri(uri)
    if not isinstance(system, fs.LocalFileSystem):
        raise ValueError(f"{uri} cannot be mapped into memory; mount the shared folder on every machine and name it with file:")
    return path
