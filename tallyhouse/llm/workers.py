"""Helpers for running this package's NumPy code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import tallyhouse
from tallyhouse.llm.arrays import Texts
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.sources.files import write_bytes
from tallyhouse.sources.scratch import scratch_folder

Batches = Iterable[pa.RecordBatch]

# Intermediate arrays are tens of times larger than their text and should roughly fit in CPU cache.
CHUNK_BYTES = 1 << 19


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, without requiring this package to be installed on executors."""
    _ship_package(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # The Python worker outlives this task, so release memory for later jobs.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    group_col: str,
    num_groups: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group in a separate task. `group_col` holds zero-based group IDs."""
    _ship_package(df.sparkSession)

    # Spark infers how to call a function from its type hints, which a `partial` lacks.
    def process_group(table: pa.Table) -> pa.Table:
        return func(table)

    return (
        df.repartitionById(num_groups, group_col)
        .groupBy(group_col)
        .applyInArrow(process_group, schema)
    )


def with_score(
    docs: DataFrame,
    score_func: Callable[[pa.Array], np.ndarray],
    output_col: str = "score",
) -> DataFrame:
    """Add a column with a fitted model's score for the full text of each document."""
    _ship_package(docs.sparkSession)

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([np.empty(0), *map(score_func, text_chunks(texts))])
        )

    return docs.withColumn(output_col, score_texts(text_or_empty()))


def text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about `CHUNK_BYTES` each, without splitting any text."""
    return (texts[start:end] for start, end in _chunk_bounds(texts, CHUNK_BYTES))


def row_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive chunks of rows, each with about `chunk_bytes` bytes of `text`."""
    for batch in batches:
        yield from (
            batch[start:end] for start, end in _chunk_bounds(batch["text"], chunk_bytes)
        )


def pack_rows(batch: pa.RecordBatch, owners: np.ndarray) -> pa.RecordBatch:
    """Serialize narrow rows into one binary `parcel` per `owner`, which is far cheaper to shuffle."""
    order = np.argsort(owners, kind="stable")
    batch, (owners, starts) = batch.take(order), np.unique(
        owners[order], return_index=True
    )
    bounds = pairwise([*starts.tolist(), len(batch)])
    payloads = [batch[start:end].serialize().to_pybytes() for start, end in bounds]
    return pa.record_batch(
        {
            "owner": pa.array(owners, pa.int32()),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def unpack_rows(payloads: pa.Array | pa.ChunkedArray, schema: pa.Schema) -> pa.Table:
    """Deserialize a `parcel` column produced by `pack_rows` into a single table."""
    batches = (
        pa.ipc.read_record_batch(pa.py_buffer(payload.as_py()), schema)
        for payload in payloads
    )
    return pa.Table.from_batches(batches, schema).combine_chunks()


def _chunk_bounds(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    _, starts = np.unique(
        Texts.of(texts).offsets[:-1] // chunk_bytes, return_index=True
    )
    return pairwise([*starts.tolist(), len(texts)])


@cache
def _ship_package(spark: SparkSession) -> None:
    root = Path(tallyhouse.__file__).parent
    # A package imported from an archive came with `--py-files`, so executors already have it.
    if not root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in root.rglob("*.py"):
            archive.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    folder = scratch_folder(spark)
    archive_name = f"{Path(folder.path).name}.zip"
    write_bytes(spark, f"{folder.path}/{archive_name}", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{archive_name}")
