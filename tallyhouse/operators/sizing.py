"""Scale partition counts with input size to keep task size bounded."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tallyhouse.session import settings, shuffle_partitions, task_values


@contextmanager
def sized_for(*tables: DataFrame) -> Iterator[None]:
    """Temporarily scale scan and shuffle partition counts to fit these materialized tables.

    Spark splits work by compressed size and caps the number of shuffle partitions, but a hash
    table of high-cardinality keys needs tens of times that size in memory. Here a task gets about
    `spark.tallyhouse.taskValues` values or, in a scan, one Parquet row group if that is larger.
    Session settings are overridden within the block. They affect query plans, never results.
    """
    spark = tables[0].sparkSession
    count_dfs = [table.agg(count("*") * len(table.columns)) for table in tables]
    sizes = [size for (size,) in reduce(DataFrame.union, count_dfs).collect()]
    values_per_task = task_values(spark)
    num_scan_tasks = max(
        spark.sparkContext.defaultParallelism, ceil(max(sizes) / values_per_task)
    )
    num_shuffle_tasks = max(
        shuffle_partitions(spark), ceil(sum(sizes) / values_per_task)
    )
    overrides = {
        "spark.sql.files.minPartitionNum": str(num_scan_tasks),
        "spark.sql.shuffle.partitions": str(num_shuffle_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides if sum(sizes) > values_per_task else {}):
        yield


def spread(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition `df` evenly if `row_count` rows exceed the per-task value limit."""
    spark = df.sparkSession
    num_tasks = ceil(row_count * len(df.columns) / task_values(spark))
    return (
        df.repartition(max(num_tasks, spark.sparkContext.defaultParallelism))
        if num_tasks > 1
        else df
    )
