"""Spark session creation, concurrent job submission and library-specific configuration."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

HOT_GROUP_ROWS = "spark.tallyhouse.hotGroupRows"
BROADCAST_BYTES = "spark.tallyhouse.broadcastBytes"
TASK_VALUES = "spark.tallyhouse.taskValues"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column takes longer than many small stages do.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default of 100 is too small for a report run or a stream to reuse its generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to that of the submitting environment."""
    builder = SparkSession.builder.appName("tallyhouse").config(map=_DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(options or {})).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, func: Callable[[str], DataFrame], names: Sequence[str]
) -> list[DataFrame]:
    """Call `func` for each name in a thread pool so small Spark jobs do not block each other."""
    with ThreadPoolExecutor(len(names)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), name) for name in names
        ]
    return [future.result() for future in futures]


def hot_group_rows(spark: SparkSession) -> int:
    """Return the row count at which a skewed group is split across tasks.

    This affects query plans only, never results.
    """
    return int(spark.conf.get(HOT_GROUP_ROWS, "100000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the on-disk size in bytes below which a lookup table is broadcast.

    The in-memory size is several times larger.
    """
    return int(spark.conf.get(BROADCAST_BYTES, str(8 << 20)))


def task_values(spark: SparkSession) -> int:
    """Return the target number of values (rows * columns) for a task that holds them in memory."""
    return int(spark.conf.get(TASK_VALUES, "5000000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
