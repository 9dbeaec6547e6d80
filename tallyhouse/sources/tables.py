"""Readers for source tables in a catalog or at `<folder>/<name>.parquet` (file or directory)."""

from collections.abc import Sequence
from functools import partial
from math import ceil
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.schemas import SCHEMAS, ddl

_FOOTERS_PER_TASK = 100


class SourceError(ValueError):
    """Raised when a source table is missing or does not match its declared schema."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, ignoring extra columns."""
    return spark.read.schema(ddl(name)).parquet(
        _validate_source_path(spark, folder, name)
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables concurrently, validating all of them before returning."""
    return run_concurrently(spark, partial(read_table, spark, folder), names)


def read_catalog_table(spark: SparkSession, name: str, identifier: str) -> DataFrame:
    """Read source `name` from the catalog table or view `identifier`, ignoring extra columns."""
    if not spark.catalog.tableExists(identifier):
        raise SourceError(f"table {name} is missing: the catalog has no {identifier}")
    df = spark.table(identifier)
    _check_columns(df, name, f"as {identifier}, table {name}")
    return df.select(*SCHEMAS[name])


def stream_table(
    spark: SparkSession, folder: str, name: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read a table as a file stream, oldest files first.

    A backlog is split into micro-batches of about `max_batch_bytes`, each with at least one file.
    """
    path = _validate_source_path(spark, folder, name)
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so match a single file with a glob.
        path = f"{folder}/{name}[.]parquet"
    reader = spark.readStream.schema(ddl(name)).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path)


def _validate_source_path(spark: SparkSession, folder: str, name: str) -> str:
    # Validate up front: Spark silently returns nulls for declared columns missing from a file.
    path = f"{folder}/{name}.parquet"
    if not files.exists(spark, path):
        raise SourceError(f"table {name} is missing: nothing at {path}")
    df = spark.read.parquet(path)
    _check_columns(df, name, f"table {name}")
    if len(paths := df.inputFiles()) > 1:
        for file in _one_file_per_schema(spark, paths):
            _check_columns(
                spark.read.parquet(unquote(file)), name, f"in {file}, table {name}"
            )
    return path


def _check_columns(df: DataFrame, name: str, label: str) -> None:
    actual_types = dict(df.dtypes)
    for column, dtype in SCHEMAS[name].items():
        if column not in actual_types:
            raise SourceError(f"{label} lacks column {column}")
        if actual_types[column] != dtype:
            raise SourceError(
                f"{label} has column {column} as {actual_types[column]}, not {dtype}"
            )


def _one_file_per_schema(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return one path per distinct footer schema, using executors when there are many files."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def read_footer_schema(path):
        try:
            return str(
                pq.read_schema(path.replace("s3a://", "s3://")).remove_metadata()
            )
        except (OSError, pa.ArrowException):
            # Treat a file Arrow cannot read as a distinct schema, so Spark's reader validates it.
            return path

    def add_schema_column(batches):
        for batch in batches:
            schemas = pa.array(
                map(read_footer_schema, batch["path"].to_pylist()), pa.string()
            )
            yield batch.append_column("schema", schemas)

    if len(paths) <= _FOOTERS_PER_TASK:
        return list({read_footer_schema(path): path for path in paths}.values())
    paths_df = spark.createDataFrame(pa.table({"path": paths}))
    repartitioned_df = paths_df.repartition(ceil(len(paths) / _FOOTERS_PER_TASK))
    schemas_df = repartitioned_df.mapInArrow(
        add_schema_column, "path string, schema string"
    )
    return [
        path for _, path in schemas_df.groupBy("schema").agg(F.min("path")).collect()
    ]
