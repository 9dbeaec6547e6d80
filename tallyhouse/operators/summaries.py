"""Grouped aggregations used to build the reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    lit,
    month,
    posexplode,
    row_number,
    sqrt,
    when,
)

from tallyhouse.functions.aggregates import alias_columns, window_total
from tallyhouse.functions.arithmetic import ratio, rounded_ratio
from tallyhouse.functions.conditions import all_of
from tallyhouse.functions.dates import to_calendar_date, days_between
from tallyhouse.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    with_constants,
)
from tallyhouse.operators.quantiles import distribution, median
from tallyhouse.sources.scratch import materialize


def flag_rate(df: DataFrame, flag_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the rate of a flag per group, over its non-null values.

    Returns `count_rows`, `count_known` (non-null flags), `count_flagged` (their sum) and
    `flag_rate`.
    """
    return df.groupBy(*by).agg(
        count("*").alias("count_rows"),
        count(flag_col).alias("count_known"),
        F.sum(flag_col).alias("count_flagged"),
        ratio(F.sum(flag_col), count(flag_col)).alias("flag_rate"),
    )


def numeric_profile(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute summary statistics for a numeric column per group.

    Returns `count_rows`, `count_known`, `sum`, `min`, `max`, `avg`, `median` and `stddev`, all
    derived from a single scan that counts each distinct value. The median is exact and `stddev`
    is the sample standard deviation.
    """
    value = col(value_col)
    frequency = col("frequency")
    non_null_count = F.max("total_places")
    counts_df = distribution(
        df, value_col, by, {"sum": coalesce(value * frequency, lit(0))}
    )
    deviation = ratio(value * col("total_places") - col("total_sum"), "total_places")
    variance = ratio(F.sum(frequency * deviation * deviation), non_null_count - 1)
    return counts_df.groupBy(*by).agg(
        coalesce(F.sum(frequency), lit(0)).alias("count_rows"),
        coalesce(non_null_count, lit(0)).alias("count_known"),
        when(non_null_count > 0, F.max("total_sum")).alias("sum"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        ratio(F.max("total_sum"), non_null_count).alias("avg"),
        median(value_col).alias("median"),
        sqrt(variance).alias("stddev"),
    )


def share_of_total(df: DataFrame, measure_col: str, within: Sequence[str]) -> DataFrame:
    """Add `group_rows`, `group_total`, `share_of_group` and `share_of_all` to every row.

    Totals are aggregated and joined back, so groups can be arbitrarily large.
    """
    input_df = materialize(df)
    totals_df = materialize(
        input_df.groupBy(*within).agg(
            count("*").alias("group_rows"), F.sum(measure_col).alias("group_total")
        )
    )
    return join_null_safe(input_df, broadcast_if_small(totals_df), within).withColumns(
        {
            "share_of_group": ratio(measure_col, "group_total"),
            "share_of_all": ratio(
                measure_col, totals_df.agg(F.sum("group_total")).scalar()
            ),
        }
    )


def distinct_reach(
    df: DataFrame, by: str, entity_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Count rows (`events`) and distinct `entities` for each non-null value of `by`.

    `all_events` and `all_entities` cover the whole `within` group, including rows with a null
    `by`. `reach` is entities / all_entities. An entity can appear in several groups, so reach
    values need not sum to 1.
    """
    entity_counts_df = df.groupBy(*within, by, entity_col).agg(
        count("*").alias("_rows")
    )
    # Filter null keys after aggregating so that both branches share one scan and shuffle.
    groups_df = (
        entity_counts_df.groupBy(*within, by)
        .agg(
            F.sum(when(col(by).isNotNull(), col("_rows"))).alias("events"),
            count(entity_col).alias("entities"),
        )
        .filter(col("events") > 0)
    )
    totals_df = (
        entity_counts_df.groupBy(*within)
        .agg(
            F.sum("_rows").alias("all_events"),
            count_distinct(entity_col).alias("all_entities"),
        )
        .filter(col("all_events") > 0)
    )
    if within:
        joined_df = join_null_safe(groups_df, totals_df, within)
    else:
        joined_df = with_constants(groups_df, totals_df)
    return joined_df.withColumn("reach", ratio("entities", "all_entities"))


def per_entity_averages(
    df: DataFrame,
    by: Sequence[str],
    count_col: str,
    value_col: str,
    places: int | None = None,
) -> DataFrame:
    """Compute group totals and averages from an input with one row per entity and group.

    Returns `entities`, `events`, `value`, `events_per_entity`, `value_per_entity` and
    `value_per_event`. Averages are rounded to `places` decimal places if it is set.
    """

    def average(dividend: str, divisor: str) -> Column:
        return (
            ratio(dividend, divisor)
            if places is None
            else rounded_ratio(dividend, divisor, places)
        )

    totals_df = df.groupBy(*by).agg(
        count("*").alias("entities"),
        F.sum(count_col).alias("events"),
        F.sum(value_col).alias("value"),
    )
    return totals_df.withColumns(
        {
            "events_per_entity": average("events", "entities"),
            "value_per_entity": average("value", "entities"),
            "value_per_event": average("value", "events"),
        }
    )


def conversion_funnel(
    df: DataFrame, stages: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows that `reached` each funnel stage, per group.

    A row reaches a stage if it meets that stage's condition and all earlier ones. `step_rate` is
    the conversion rate from the previous stage, and `overall_rate` from the first stage.
    """
    conditions = list(stages.values())
    stage_counts = array(
        *(count_if(all_of(conditions[: i + 1])) for i in range(len(stages)))
    )
    counts, index = col("counts"), col("index")
    return (
        df.groupBy(*by)
        .agg(stage_counts.alias("counts"))
        .select("*", posexplode(counts).alias("index", "reached"))
        .select(
            *by,
            (index + 1).cast("bigint").alias("stage_no"),
            get(lit(list(stages)), index).alias("stage"),
            "reached",
            ratio("reached", get(counts, index - 1)).alias("step_rate"),
            ratio("reached", get(counts, 0)).alias("overall_rate"),
        )
    )


def mean_event_gap(
    df: DataFrame,
    entity_col: str,
    timestamp_col: str,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the mean number of days between consecutive dated events for each entity.

    Returns `count_dated`, `first_day`, `last_day`, `avg_count_day` and any extra `measures`.
    """
    date_ranges_df = df.groupBy(entity_col).agg(
        *alias_columns(measures or {}),
        count(timestamp_col).alias("count_dated"),
        to_calendar_date(F.min(timestamp_col)).alias("first_day"),
        to_calendar_date(F.max(timestamp_col)).alias("last_day"),
    )
    return date_ranges_df.withColumn(
        "avg_count_day", mean_interval_days("first_day", "last_day", "count_dated")
    )


def mean_interval_days(
    first_date_col: str, last_date_col: str, count_col: str
) -> Column:
    """Return the mean number of days between events, or null for fewer than two events.

    The intervals sum to the full date range, so no sort is needed.
    """
    return ratio(days_between(first_date_col, last_date_col), col(count_col) - 1)


def seasonal_profile(
    df: DataFrame, date_col: str, measures: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by group and calendar month (`number_month`) across all years.

    Returns `count_rows`, the measures, `count_all` (the group's count over all months) and
    `rank_month`. Months are ranked by descending row count, with ties going to the earlier month.
    Rows with a null date are excluded.
    """
    rank_window = Window.partitionBy(*by).orderBy(desc("count_rows"), "number_month")
    return (
        df.filter(col(date_col).isNotNull())
        .groupBy(*by, month(date_col).cast("bigint").alias("number_month"))
        .agg(count("*").alias("count_rows"), *alias_columns(measures))
        .withColumns(
            {
                "count_all": window_total("count_rows", *by),
                "rank_month": row_number().over(rank_window).cast("bigint"),
            }
        )
    )
