"""Percentile-based outlier removal."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    get,
    lit,
    log1p,
    percentile_approx,
    posexplode,
    signum,
    when,
)

from tallyhouse.functions.conditions import all_of

# The first pass uses log-scale buckets of width 1/32, which covers all doubles in fewer than
# 50,000 buckets. Each later pass splits the remaining range into equal-width buckets.
_STEPS_PER_LOG_UNIT = 32
_BUCKETS_PER_PASS = 4096


class PercentileLimit(NamedTuple):
    """A column percentile used as an exclusive upper bound, or lower bound if `upper` is false."""

    column: str
    fraction: float
    upper: bool = True

    def passed(self, bound: float | None) -> Column:
        """Return a predicate that is true if the value is null or strictly within `bound`."""
        value = col(self.column)
        bound = lit(bound).cast("double")
        return value.isNull() | (value < bound if self.upper else value > bound)


class _SearchRange(NamedTuple):
    """An inclusive range [`low`, `high`] in which the target value has 1-based rank `place`."""

    low: float
    high: float
    place: int


def percentile_bounds(
    df: DataFrame, limits: Sequence[PercentileLimit]
) -> dict[PercentileLimit, float | None]:
    """Compute each exact percentile: the value at rank ceil(fraction * n) of n non-null values.

    Avoids sorting or shuffling the input rows. Each pass builds a histogram of bounded size and
    narrows the search to the bucket containing the target rank, until one distinct value remains.
    Real-world data typically takes two passes. Values must be finite.
    """
    value = col("value")
    log_bucket = signum(value) * log1p(F.abs(value)) * _STEPS_PER_LOG_UNIT
    searches = {}
    for limit, buckets in _count_buckets(df, limits, log_bucket).items():
        total_count = sum(count for _, _, count in buckets)
        searches[limit] = _find_bucket_at_rank(
            buckets, math.ceil(Fraction(str(limit.fraction)) * total_count)
        )

    while unresolved := [
        limit for limit, search in searches.items() if search.low < search.high
    ]:
        low = get(lit([searches[limit].low for limit in unresolved]), "number")
        high = get(lit([searches[limit].high for limit in unresolved]), "number")
        linear_bucket = when(
            value.between(low, high), (value - low) / (high - low) * _BUCKETS_PER_PASS
        )
        for limit, buckets in _count_buckets(df, unresolved, linear_bucket).items():
            searches[limit] = _find_bucket_at_rank(buckets, searches[limit].place)
    return {
        limit: searches[limit].low if limit in searches else None for limit in limits
    }


def estimate_bounds(
    df: DataFrame, limits: Sequence[PercentileLimit], accuracy: int = 10_000
) -> dict[PercentileLimit, float | None]:
    """Approximate all percentiles in a single pass.

    Each estimate is a value from the data, with a rank error of at most n / accuracy.
    """
    estimates = [
        percentile_approx(col(limit.column).cast("double"), limit.fraction, accuracy)
        for limit in limits
    ]
    return dict(zip(limits, df.agg(*estimates).first()))


def within_bounds(bounds: Mapping[PercentileLimit, float | None]) -> Column:
    """Return a predicate for rows within all bounds. Literal bounds allow predicate pushdown."""
    return all_of(limit.passed(bound) for limit, bound in bounds.items())


def trim_outliers(df: DataFrame, limits: Sequence[PercentileLimit]) -> DataFrame:
    """Keep rows strictly within all limits, which are computed on the unfiltered input."""
    return df.filter(within_bounds(percentile_bounds(df, limits)))


def _count_buckets(
    df: DataFrame, limits: Sequence[PercentileLimit], bucket_expr: Column
) -> dict[PercentileLimit, list[tuple[float, float, int]]]:
    """Build a histogram for each limit, as (min, max, count) tuples in ascending bucket order.

    The bucket ID is the floor of `bucket_expr`, an expression over the `value` column and the
    limit's index, `number`.
    """
    values = array(*(limit.column for limit in limits)).cast("array<double>")
    counts_df = (
        df.select(posexplode(values).alias("number", "value"))
        .withColumn("bucket", floor(bucket_expr))
        .filter(col("bucket").isNotNull())
        .groupBy("number", "bucket")
        .agg(F.min("value"), F.max("value"), F.count("*"))
    )
    histograms: dict[PercentileLimit, list[tuple[float, float, int]]] = {}
    for limit_index, _, low, high, count in sorted(counts_df.collect()):
        histograms.setdefault(limits[limit_index], []).append((low, high, count))
    return histograms


def _find_bucket_at_rank(
    buckets: Sequence[tuple[float, float, int]], rank: int
) -> _SearchRange:
    for low, high, count in buckets:
        if rank <= count:
            return _SearchRange(low, high, rank)
        rank -= count
    raise RuntimeError("the table changed while its percentiles were being computed")
