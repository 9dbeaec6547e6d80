"""Row numbers, running totals and lag/lead values for groups too large for one task.

A window function sorts each group in a single task. These operators range-partition the rows
into partitions of about equal size, apply the window within each partition, and use a small
summary table to add the offsets from preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.arithmetic import ColumnOrName, ntile_bucket
from tallyhouse.functions.conditions import all_of, map_labels
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.session import hot_group_rows, shuffle_partitions
from tallyhouse.sources.scratch import materialize, release, temporarily

# Expected number of rows that skew detection samples from a group at the hot group threshold.
_SAMPLES_PER_HOT_GROUP = 100


def running_totals(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `running_<name>` (including the current row) and `total_<name>` for each measure.

    Sums restart for each `by` group. `order` should be unique within a group, and measures
    should be non-null.
    """
    partitioned = _materialize_with_partition_id(df.repartitionByRange(*by, *order))
    partition_window = Window.partitionBy(*by, "_slice").orderBy(*order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_sums = {
        name: F.sum(value).over(running_window) for name, value in measures.items()
    }
    totals = {name: F.sum(value).over(total_window) for name, value in measures.items()}

    # Each partition is one file. A small input has a single partition and needs no offsets.
    num_partitions = max(1, len(partitioned.inputFiles()))
    rows = partitioned.repartitionById(num_partitions, "_slice")
    if num_partitions > 1:
        boundary_sums = broadcast(_partition_boundary_sums(partitioned, measures, by))
        rows = join_null_safe(rows, boundary_sums, [*by, "_slice"], "left")
        for name in measures:
            running_sums[name] += coalesce(f"_before_{name}", lit(0))
            totals[name] = coalesce(f"_total_{name}", totals[name])
    return rows.select(
        *df.columns,
        *(running_sums[name].alias(f"running_{name}") for name in measures),
        *(totals[name].alias(f"total_{name}") for name in measures),
    )


def with_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`."""
    counted = running_totals(df, order, {"rows": lit(1)}, by)
    return counted.withColumnsRenamed(
        {"running_rows": "position", "total_rows": "group_size"}
    )


def quantile_segments(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    labels: Sequence,
    by: Sequence[str] = (),
) -> DataFrame:
    """Split each ordered group into one equal-sized `segment` per label, and add `position`."""
    bucket = ntile_bucket(col("position"), col("group_size"), len(labels))
    bucketed = (
        with_row_number(df, order, by).withColumn("segment", bucket).drop("group_size")
    )
    return bucketed.withColumn(
        "segment", map_labels("segment", dict(enumerate(labels, start=1)))
    )


def with_sequence_columns(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's `position` within its group, and the `previous` and `following` sort keys.

    The input is sampled and then shuffled once. If the sample shows a hot group, sampled rows are
    used as the bounds of equal-sized range partitions, which may split groups. The input is only
    materialized, with a tie-breaker id, when duplicate keys would make a partition too large.
    Columns sort ascending, nulls first.
    """
    bounds_df = _sample_partition_bounds(df, by, order)
    if bounds_df is None:
        group_window = Window.partitionBy(*by).orderBy(*order)
        sort_key = struct(*order)
        return df.select(
            *df.columns,
            row_number().over(group_window).cast("bigint").alias("position"),
            lag(sort_key).over(group_window).alias("previous"),
            lead(sort_key).over(group_window).alias("following"),
        )
    if bounds_df.filter(size(array_distinct("ends")) < size("ends")).isEmpty():
        return _with_partitioned_sequence_columns(df, by, order, bounds_df)
    release(bounds_df)
    with_tiebreaker = materialize(df.withColumn("_tie", monotonically_increasing_id()))
    bounds_df = _sample_partition_bounds(
        with_tiebreaker, by, [*order, "_tie"], only_if_hot=False
    )
    return _with_partitioned_sequence_columns(
        with_tiebreaker, by, order, bounds_df
    ).drop("_tie")


def _sample_partition_bounds(
    df: DataFrame, by: Sequence[str], order: Sequence[str], only_if_hot: bool = True
) -> DataFrame | None:
    """Materialize one row with `ends`, the sorted upper bounds of all partitions but the last.

    The bounds are sampled rows. Return None if `only_if_hot` is set and no hot group is detected.
    """
    hot_threshold = hot_group_rows(df.sparkSession)
    num_partitions = shuffle_partitions(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_GROUP / hot_threshold)
    with temporarily(df.select(*by, *order).sample(fraction, seed=1)) as sample:
        group_sizes = sample.groupBy(*by).agg(count("*").alias("_rows"))
        if (
            only_if_hot
            and group_sizes.filter(col("_rows") >= hot_threshold * fraction).isEmpty()
        ):
            return None
        ranked = with_row_number(sample.select(struct("*").alias("place")), ["place"])
        position = col("position")
        sample_size = col("group_size")
        bounds = ranked.filter(
            (position * num_partitions % sample_size < num_partitions)
            & (position < sample_size)
        )
        return materialize(bounds.agg(sort_array(collect_list("place")).alias("ends")))


def _with_partitioned_sequence_columns(
    df: DataFrame, by: Sequence[str], order: Sequence[str], bounds_df: DataFrame
) -> DataFrame:
    bounds = bounds_df.scalar()
    partition_id = col("_slice")
    sort_key = struct(*order)
    range_key = struct(*bounds_df.schema["ends"].dataType.elementType.names)
    num_partitions = shuffle_partitions(df.sparkSession)
    # Binary search for the partition id: the number of bounds below the row's key.
    assigned = df.withColumn("_slice", lit(0))
    for bit in reversed(range((num_partitions - 1).bit_length())):
        candidate_id = partition_id + (1 << bit)
        exceeds_bound = get(bounds, candidate_id - 1) < range_key
        assigned = assigned.withColumn(
            "_slice", when(exceeds_bound, candidate_id).otherwise(partition_id)
        )
    shuffled = assigned.repartitionById(num_partitions, "_slice")

    lower = get(bounds, partition_id - 1)
    upper = get(bounds, partition_id)
    spans_previous = (lower < range_key) & all_of(
        lower[name].eqNullSafe(col(name)) for name in by
    )
    may_span_next = (range_key <= upper) & all_of(
        upper[name].eqNullSafe(col(name)) for name in by
    )
    # Spark reuses the shuffle if every column is needed here, and prunes any unused summary.
    by_partition = (shuffled if set(df.columns) <= {*by, *order} else assigned).groupBy(
        partition_id
    )
    running_window = Window.partitionBy(*(upper[name] for name in by)).orderBy(
        partition_id
    )
    counts = by_partition.agg(count_if(may_span_next).alias("_rows"))
    running_counts = _values_by_partition(counts, F.sum("_rows").over(running_window))
    first_keys = _values_by_partition(
        by_partition.agg(F.min(when(spans_previous, sort_key)).alias("_key")),
        col("_key"),
    )

    row_offset = when(spans_previous, get(running_counts, partition_id - 1)).otherwise(
        0
    )
    boundary_lag = when(
        spans_previous, struct(*(lower[name].alias(name) for name in order))
    )
    boundary_lead = when(may_span_next, get(first_keys, partition_id + 1))
    partition_window = Window.partitionBy(*by, partition_id).orderBy(*order)
    return shuffled.select(
        *df.columns,
        (row_number().over(partition_window) + row_offset).alias("position"),
        coalesce(lag(sort_key).over(partition_window), boundary_lag).alias("previous"),
        coalesce(lead(sort_key).over(partition_window), boundary_lead).alias(
            "following"
        ),
    )


def _values_by_partition(summary: DataFrame, value: Column) -> Column:
    """Collect `value` into an array indexed by partition id.

    Each partition includes its upper bound row, so only the last one can be empty.
    """
    entries = summary.select(struct("_slice", value.alias("value")).alias("entry"))
    return entries.agg(sort_array(collect_list("entry"))["value"]).scalar()


def _materialize_with_partition_id(df: DataFrame) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep partition ids stable.
    return materialize(df.withColumn("_slice", spark_partition_id()))


def _partition_boundary_sums(
    partitioned: DataFrame, measures: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Compute offsets and totals for groups that span partitions (at most two per partition)."""
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        partitioned.groupBy(*by, "_slice")
        .agg(*(F.sum(value).alias(f"_own_{name}") for name, value in measures.items()))
        .select(
            *by,
            "_slice",
            count("*").over(group_window).alias("_slices"),
            *(
                F.sum(f"_own_{name}").over(preceding_window).alias(f"_before_{name}")
                for name in measures
            ),
            *(
                F.sum(f"_own_{name}").over(group_window).alias(f"_total_{name}")
                for name in measures
            ),
        )
        .filter(col("_slices") > 1)
    )
