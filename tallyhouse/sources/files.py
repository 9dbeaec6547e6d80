"""Utilities for writing tables to any Hadoop-compatible file system."""

import uuid
from collections.abc import Sequence
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession


def publish(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    **parquet_options: str,
) -> DataFrame:
    """Write `df` as plain Parquet to `<folder>/<name>` and return a DataFrame that reads it.

    Data is written under `_staging` and renamed into place once complete, so an interrupted job
    never leaves a partial table. The previous version is archived under `_superseded` and is
    restored if the swap fails.
    """
    spark = df.sparkSession
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    staging_path = f"{folder}/_staging/{version}"
    target_path = f"{folder}/{name}"
    df.write.options(**parquet_options).partitionBy(*partition_by).parquet(staging_path)
    backup_path = f"{folder}/_superseded/{name}/{version}"
    try:
        if exists(spark, target_path):
            _move(spark, target_path, backup_path)
        _move(spark, staging_path, target_path)
    except BaseException:
        if exists(spark, backup_path) and not exists(spark, target_path):
            _move(spark, backup_path, target_path)
        raise
    return spark.read.schema(df.schema).parquet(target_path).select(*df.columns)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory. The path must exist."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


class TemporaryFolder:
    """A temporary directory under `parent`, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/tallyhouse-{uuid.uuid4().hex}"
        self._system, self._location = _locate(spark, self.path)
        if not self._system.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")
        self._system.deleteOnExit(self._location)

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers without access to Spark's configuration."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _locate(spark, source)
    _, target_path = _locate(spark, target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
