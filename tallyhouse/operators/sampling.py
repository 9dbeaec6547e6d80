"""Stratified sampling with exact sample sizes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, shiftright, xxhash64

from tallyhouse.operators.joins import broadcast_if_small, join_null_safe
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.sources.scratch import materialize

# The leading bits of a row's 64-bit hash assign it to one of 256 equally likely buckets (bands).
_BAND_BITS = 8


def stratified_sample(
    df: DataFrame,
    by: Sequence[str],
    key: str,
    size_fn: Callable[[Column], Column],
    seed: int = 0,
) -> DataFrame:
    """Sample exactly `size_fn(stratum_size)` rows per stratum, adding `stratum_size` and `weight`.

    Rows with the lowest hash of their unique `key` are selected, so row order does not matter.
    Whole hash buckets are included until one reaches the sample size; only that bucket is sorted.
    """
    hashed = df.withColumn("_lot", xxhash64(lit(seed), key))
    hashed = hashed.withColumn("_band", shiftright("_lot", 64 - _BAND_BITS))
    stratum_window = Window.partitionBy(*by)
    count = col("count")
    preceding_count = F.sum(count).over(stratum_window.orderBy("_band")) - count
    cutoffs = materialize(
        hashed.groupBy(*by, "_band")
        .count()
        .withColumns(
            {
                "stratum_size": F.sum(count).over(stratum_window),
                "_earlier": preceding_count,
            }
        )
        .withColumn("_wanted", least(size_fn(col("stratum_size")), "stratum_size"))
        .withColumn("_missing", col("_wanted") - col("_earlier"))
        .filter(col("_missing").between(1, count))
        .select(
            *by,
            col("_band").alias("_last_band"),
            "_missing",
            "stratum_size",
            (col("stratum_size") / col("_wanted")).alias("weight"),
        )
    )
    rows = join_null_safe(hashed, broadcast_if_small(cutoffs), by)
    below_cutoff = rows.filter(col("_band") < col("_last_band"))
    at_cutoff = with_row_number(
        rows.filter(col("_band") == col("_last_band")), ["_lot", key], by
    )
    sampled_at_cutoff = at_cutoff.filter(col("position") <= col("_missing"))
    columns = [*df.columns, "stratum_size", "weight"]
    return below_cutoff.select(columns).union(sampled_at_cutoff.select(columns))
