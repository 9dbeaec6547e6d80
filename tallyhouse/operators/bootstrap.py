"""Bootstrap means for groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize


def bootstrap_means(
    histogram: DataFrame,
    group_col: str,
    value_col: str,
    num_resamples: int,
    values_per_bucket: int = 1024,
) -> DataFrame:
    """Return the `mean` of each bootstrap resample (`draw`) for each non-null group.

    `histogram` is a materialized table of each group's distinct values and their `frequency`.
    Each resample is a multinomial draw of the group's size over these values, so its cost is
    independent of the row count. Values are hashed into buckets: every bucket reproduces the same
    allocation of rows across buckets, then samples its own rows. Seeds depend only on the group
    key, so results are independent of row order.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def resample_batches(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for row_index, bucket in enumerate(batch.to_pylist()):
                sizes = np.array(bucket["sizes"])
                seed = bucket["seed"] % 2**64
                bucket_number = bucket["number"]
                allocation_rng = np.random.default_rng([seed, 0])
                sample_sizes = allocation_rng.multinomial(
                    sizes.sum(), sizes / sizes.sum(), num_resamples
                )[:, bucket_number - 1]
                probabilities = (
                    np.array(bucket["frequencies"]) / sizes[bucket_number - 1]
                )
                value_counts = np.random.default_rng([seed, bucket_number]).multinomial(
                    sample_sizes, probabilities
                )
                result = batch.select([group_col, "size"]).take(
                    np.full(num_resamples, row_index)
                )
                result = result.append_column(
                    "draw", pa.array(np.arange(num_resamples))
                )
                yield result.append_column(
                    "total", pa.array((value_counts * bucket["values"]).sum(axis=1))
                )

    bucket_counts = histogram.groupBy(group_col).agg(
        ceil(count("*") / values_per_bucket).alias("parts")
    )
    value_frequencies = sort_array(collect_list(struct(value_col, "frequency")))
    group_window = Window.partitionBy(group_col).orderBy("part")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    schema = f"{group_col} {dict(histogram.dtypes)[group_col]}, size bigint, draw bigint, total double"
    # Sum in sorted order to make floating-point rounding deterministic.
    total = aggregate(
        sort_array(collect_list("total")), lit(0.0), lambda acc, x: acc + x
    )
    return (
        histogram.join(broadcast_if_small(materialize(bucket_counts)), group_col)
        .groupBy(group_col, pmod(xxhash64(value_col), "parts").alias("part"))
        .agg(value_frequencies.alias("cells"), F.sum("frequency").alias("rows"))
        .select(
            group_col,
            xxhash64(group_col).alias("seed"),
            row_number().over(group_window).alias("number"),
            collect_list("rows").over(unbounded_window).alias("sizes"),
            F.sum("rows").over(unbounded_window).alias("size"),
            col("cells")[value_col].alias("values"),
            col("cells.frequency").alias("frequencies"),
        )
        .repartition(shuffle_partitions(histogram.sparkSession), group_col, "number")
        .mapInArrow(resample_batches, schema)
        .groupBy(group_col, "size", "draw")
        .agg((total / col("size")).alias("mean"))
        .drop("size")
    )
