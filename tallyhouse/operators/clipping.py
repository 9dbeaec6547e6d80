"""Per-group outlier removal using iterative sigma clipping."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, stddev_samp

from tallyhouse.functions.aggregates import alias_columns
from tallyhouse.operators.joins import broadcast_if_small, join_null_safe
from tallyhouse.sources.scratch import materialize, release

# Added to the clipping threshold so that floating-point error never clips a constant group.
_TOLERANCE = 1e-9


def sigma_clip(
    df: DataFrame,
    value: Column,
    by: Sequence[str],
    measures: Mapping[str, Column],
    num_stddevs: float = 3.0,
) -> DataFrame:
    """Sigma-clip each group until convergence and aggregate `measures` over the remaining rows.

    Also returns `count_rows`, `count_kept` and the number of `passes` that removed rows. A group's
    retained values always form an interval, so each pass needs only one row of state per group
    and one scan: the input rows are neither shuffled nor rewritten.
    """
    input_df = materialize(df.withColumn("_value", value))
    value = col("_value")
    mean = avg(value)
    threshold = num_stddevs * coalesce(stddev_samp(value), lit(0.0)) + _TOLERANCE
    summary_aggs = [
        count("*").alias("count_kept"),
        *alias_columns(measures),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
        mean.alias("_mean"),
        threshold.alias("_reach"),
        (greatest(F.max(value) - mean, mean - F.min(value)) > threshold).alias(
            "_unsettled"
        ),
    ]
    is_inlier = value.between(col("_low"), col("_high")) & (
        F.abs(value - col("_mean")) <= col("_reach")
    )

    initial_aggs = [
        count("*").alias("count_rows"),
        lit(0).cast("bigint").alias("passes"),
    ]
    update_aggs = [
        F.max("count_rows").alias("count_rows"),
        (F.max("passes") + 1).alias("passes"),
    ]
    group_stats = materialize(input_df.groupBy(*by).agg(*initial_aggs, *summary_aggs))
    while not (unconverged := group_stats.filter("_unsettled")).isEmpty():
        inliers = join_null_safe(input_df, broadcast_if_small(unconverged), by).filter(
            is_inlier
        )
        converged = group_stats.filter(~col("_unsettled"))
        clipped_stats = inliers.groupBy(*by).agg(*update_aggs, *summary_aggs)
        prev_stats = group_stats
        group_stats = materialize(clipped_stats.union(converged))
        release(prev_stats)
    release(input_df)
    return group_stats.select(*by, "count_rows", "count_kept", "passes", *measures)
