"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import TemporaryFolder

_SCRATCH_FOLDER_BY_DF: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a scratch directory shared by all executors and deleted on application exit."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = Path(tempfile.gettempdir()).as_uri()
    return TemporaryFolder(spark, shared_dir)


def scratch_path(spark: SparkSession) -> str:
    """Create a scratch directory, deleted on application exit, and return its path."""
    return scratch_folder(spark).path


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), **parquet_options: str
) -> DataFrame:
    """Compute `df` once, write it to shared storage and return a DataFrame that reads it.

    This truncates the lineage and tolerates executor loss. It also makes it safe to join an
    aggregate back to its input: the planner sees the table's actual size and broadcasts it
    only if it is small. Otherwise it can apply skew join optimization, which it will not do
    for a join directly on top of an aggregation.
    """
    folder = scratch_folder(df.sparkSession)
    df.write.options(**parquet_options).partitionBy(*partition_by).parquet(
        f"{folder.path}/rows"
    )
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(
        f"{folder.path}/rows"
    )
    _SCRATCH_FOLDER_BY_DF[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. They cannot be read afterwards."""
    for df in dfs:
        _SCRATCH_FOLDER_BY_DF.pop(df).remove()


@contextmanager
def temporarily(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` for the duration of a `with` block."""
    materialized_df = materialize(df)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
