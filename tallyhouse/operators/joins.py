"""Join helpers for lookup tables, group totals and pre-join filtering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, struct, unix_date

from tallyhouse.functions.conditions import all_of, any_of
from tallyhouse.session import broadcast_bytes

# `covering_ranges` uses this many buckets to find gaps, so it returns at most half as many ranges.
_RANGE_STEPS = 256
_BYTES_PER_NUMBER = 8


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Broadcast a materialized table if its files are under `spark.tallyhouse.broadcastBytes`.

    Broadcasting avoids shuffling the other side of the join, regardless of key skew. Larger
    tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(lookup) if is_small(lookup) else lookup


def is_small(table: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast."""
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) < broadcast_bytes(table.sparkSession)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on one or more `keys` using null-safe equality, keeping the left key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def with_group_totals(
    df: DataFrame, totals: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Join rows to their group's numeric `totals`, handling skewed keys separately.

    Both inputs must be materialized. `size` names the row count column in `totals`.

    Totals of groups with at least 1/n of all rows are broadcast, so those rows are not
    shuffled. There are at most n such groups for any input size, and n is chosen to fit in
    `spark.tallyhouse.broadcastBytes`. The remaining rows have no hot keys and use a shuffle join.
    """
    max_groups = broadcast_bytes(df.sparkSession) // (
        _BYTES_PER_NUMBER * len(totals.columns)
    )
    (total_rows,) = totals.agg(F.sum(size)).first()
    is_large = col(size) * max_groups >= (total_rows or 0)
    large_groups = broadcast(totals.filter(is_large))
    # Force a sort-merge join: the number of small groups grows with the input, and their file size
    # underestimates their size in memory.
    small_groups = totals.filter(~is_large).hint("merge")
    return df.join(large_groups, keys).unionByName(
        df.join(large_groups, keys, "left_anti").join(small_groups, keys)
    )


def with_constants(df: DataFrame, constants: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row, using one scalar subquery."""
    with_struct = df.withColumn("_constants", constants.select(struct("*")).scalar())
    return with_struct.select(*df.columns, "_constants.*")


def filter_by_keys(
    df: DataFrame, keys: DataFrame, along: str | None = None
) -> DataFrame:
    """Filter `df` with a null-safe semi join against the materialized table `keys`.

    If `keys` is small enough to broadcast, `df` is not shuffled. If the files of `df` are sorted by
    a key column, pass it as `along` so that the scan can skip ranges that contain none of the keys.
    """
    if along:
        range_filters = [
            col(along).between(low, high) for low, high in covering_ranges(keys, along)
        ]
        df = df.filter(any_of([col(along).isNull(), *range_filters]))
    return join_null_safe(df, broadcast_if_small(keys), keys.columns, "left_semi")


def covering_ranges(df: DataFrame, column: str) -> list[tuple]:
    """Return a few inclusive ranges covering all non-null values of an integer or date column."""
    value = col(column)
    numeric_value = (unix_date(value) if (column, "date") in df.dtypes else value).cast(
        "double"
    )
    min_value, max_value = df.agg(F.min(numeric_value), F.max(numeric_value)).first()
    if min_value is None:
        return []
    bucket = floor(
        (numeric_value - min_value) / (max_value - min_value + 1) * _RANGE_STEPS
    )
    bucket_bounds = (
        df.dropna(subset=column).groupBy(bucket).agg(F.min(value), F.max(value))
    )
    ranges, previous_id = [], None
    for bucket_id, low, high in sorted(bucket_bounds.collect()):
        ranges.append((ranges.pop()[0] if bucket_id - 1 == previous_id else low, high))
        previous_id = bucket_id
    return ranges
