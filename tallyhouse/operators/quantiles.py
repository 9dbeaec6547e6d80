"""Exact medians, percentiles and tied ranks for groups of any size.

Spark's built-in exact percentile collects all distinct values of a group in one task's memory.
`distribution` keeps them distributed; the other functions are expressions over its result:

    distribution(purchases, "amount", by=["item_code"]).groupBy("item_code").agg(median("amount"))
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, lit, log1p, signum, when

from tallyhouse.functions.arithmetic import integer_divide
from tallyhouse.operators.joins import broadcast_if_small, join_null_safe
from tallyhouse.operators.ordering import running_totals
from tallyhouse.sources.scratch import materialize

# Buckets are 1/32 wide on a log scale, so fewer than 50,000 cover the full range of doubles.
_BUCKETS_PER_LOG_UNIT = 32


def distribution(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    extra_measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group and distinct value, with its `frequency` and cumulative count."""
    histogram = df.groupBy(*by, value).agg(count("*").alias("frequency"))
    return with_cumulative_counts(histogram, value, by, extra_measures)


def with_cumulative_counts(
    histogram: DataFrame,
    value: str,
    by: Sequence[str] = (),
    extra_measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add cumulative counts to distinct values with a `frequency`. Nulls are not counted.

    `running_places` is the count up to and including a value, and `total_places` is the group's
    count. Any `extra_measures` are accumulated in the same pass by `running_totals`.
    """
    non_null_count = when(col(value).isNotNull(), col("frequency")).otherwise(0)
    return running_totals(
        histogram, [value], {"places": non_null_count, **(extra_measures or {})}, by
    )


def percentile(value: str, fraction: float) -> Column:
    """Aggregate to the value at rank ceil(fraction * n) of n, without interpolation."""
    numerator, denominator = Fraction(str(fraction)).as_integer_ratio()
    rank = integer_divide(
        col("total_places") * numerator + denominator - 1, denominator
    )
    return _value_at_rank(value, greatest(rank, lit(1)))


def median(value: str) -> Column:
    """Aggregate to the middle value, or the mean of the two middle values. Decimals stay exact."""
    lower = _value_at_rank(value, integer_divide(col("total_places") + 1, 2))
    upper = _value_at_rank(value, integer_divide(col("total_places") + 2, 2))
    return (lower + upper) / 2


def group_medians(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute the `count` and exact `median` of each group's non-null values, if it has any.

    Intended for high-cardinality columns, whose distribution would be as large as the input. One
    pass counts values in narrow buckets, and a second sorts only each group's median bucket.
    """
    log_scaled = signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT
    bucketed = df.dropna(subset=value).select(
        *by, value, floor(log_scaled).alias("_bucket")
    )
    group_window = Window.partitionBy(*by)
    bucket_size = col("_size")
    offset = col("_before")
    lower_rank, upper_rank = (
        integer_divide(col("count") + increment, 2) for increment in (1, 2)
    )
    median_buckets = materialize(
        bucketed.groupBy(*by, "_bucket")
        .agg(count("*").alias("_size"))
        .withColumn("count", F.sum(bucket_size).over(group_window))
        .withColumn(
            "_before",
            F.sum(bucket_size).over(group_window.orderBy("_bucket")) - bucket_size,
        )
        .filter((offset < upper_rank) & (offset + bucket_size >= lower_rank))
        .withColumn("_before", F.min(offset).over(group_window))
    )
    candidates = join_null_safe(
        bucketed, broadcast_if_small(median_buckets), [*by, "_bucket"]
    )
    median_expr = (
        _value_at_rank(value, lower_rank - offset)
        + _value_at_rank(value, upper_rank - offset)
    ) / 2
    keys = [*by, "count", "_before"]
    medians = (
        distribution(candidates, value, keys)
        .groupBy(keys)
        .agg(median_expr.alias("median"))
    )
    return medians.drop("_before")


def centred_rank(frequency: str = "frequency", measure: str = "places") -> Column:
    """Return a value's average rank minus the mean rank of its group."""
    return (
        2 * col(f"running_{measure}") - col(frequency) - col(f"total_{measure}")
    ) / 2


def _value_at_rank(value: str, rank: Column) -> Column:
    return F.min(when(col("running_places") >= rank, col(value)))
