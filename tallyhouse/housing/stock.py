"""Housing stock profiling: outlier bounds and their impact, layout rates and sampling."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
)

from tallyhouse.functions.arithmetic import ratio, integer_divide
from tallyhouse.housing.listings import (
    OUTLIER_LIMITS,
    is_within_bounds,
    compute_outlier_bounds,
)
from tallyhouse.operators.sampling import stratified_sample
from tallyhouse.operators.summaries import flag_rate
from tallyhouse.operators.trimming import PercentileLimit, estimate_bounds


def outlier_limits(flats: DataFrame) -> DataFrame:
    """Return a single row with the exact percentile bounds used to identify outlier flats."""
    single_row = flats.sparkSession.range(1, numPartitions=1)
    return single_row.select(_limit_columns(compute_outlier_bounds(flats)))


def approx_outlier_limits(flats: DataFrame) -> DataFrame:
    """Estimate outlier bounds in one pass and count exactly how many flats fall within them.

    Bounds are exclusive, so an estimate that is off by one value can drop every flat with a given
    room count. For that reason the reports do not use these estimates.
    """
    bounds = estimate_bounds(flats, list(OUTLIER_LIMITS.values()))
    return flats.agg(
        *_limit_columns(bounds),
        count("*").alias("count_flats"),
        count_if(is_within_bounds(bounds)).alias("count_kept"),
    )


def trim_impact(flats: DataFrame) -> DataFrame:
    """Count flats dropped by each outlier rule: in total, at its bound, and by that rule only."""
    rules = {"total_area_null": ("total_area", None, col("total_area").isNull())}
    for limit, bound in compute_outlier_bounds(flats).items():
        name = f"{limit.column}_{'high' if limit.upper else 'low'}"
        rules[name] = (limit.column, bound, ~limit.passed(bound))
    flagged = flats.withColumns(
        {name: is_violated for name, (_, _, is_violated) in rules.items()}
    )
    flagged = flagged.withColumn(
        "rules_broken", reduce(operator.add, (col(name).cast("int") for name in rules))
    )
    rule_stats = [
        struct(
            lit(name).alias("trim_rule"),
            lit(bound).cast("double").alias("limit_value"),
            count_if(name).alias("dropped"),
            count_if(col(column) == lit(bound)).alias("at_limit"),
            count_if(col(name) & (col("rules_broken") == 1)).alias("dropped_alone"),
            ratio(count_if(name), count("*")).alias("share_dropped"),
        )
        for name, (column, bound, _) in rules.items()
    ]
    return flagged.agg(array(*rule_stats).alias("rules")).select(inline("rules"))


def layout_rates(flats: DataFrame) -> DataFrame:
    """Compute the proportion of apartments and of open-plan flats by city and room count."""
    group_keys = ["city_id", "rooms"]
    flags = flats.unpivot(group_keys, ["is_apartment", "open_plan"], "flag", "is_set")
    rates = flag_rate(flags, "is_set", by=[*group_keys, "flag"])
    return rates.withColumnRenamed("count_rows", "count_flats")


def sample_by_locality(
    flats: DataFrame, downsample_factor: int = 10, min_samples: int = 20, seed: int = 0
) -> DataFrame:
    """Return a sample of flats stratified by city and weighted to represent the population.

    Takes one in `downsample_factor` flats per city, and at least `min_samples` where available.
    """

    def get_sample_size(n_flats: Column) -> Column:
        return greatest(
            integer_divide(n_flats + downsample_factor - 1, downsample_factor),
            lit(min_samples),
        )

    population = flats.select("id", "city_id", "total_area")
    return stratified_sample(population, ["city_id"], "id", get_sample_size, seed)


def _limit_columns(bounds: Mapping[PercentileLimit, float | None]) -> list[Column]:
    return [
        lit(bounds[limit]).cast("double").alias(name)
        for name, limit in OUTLIER_LIMITS.items()
    ]
