"""Sensitivity analysis that runs the housing reports under different assumptions."""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.functions.conditions import Range
from tallyhouse.housing.listings import Market, listing_facts, compute_outlier_bounds
from tallyhouse.plans.report_runs import (
    HOUSING_TABLES,
    housing_reports,
    publish_reports,
)
from tallyhouse.sources.tables import read_tables

_OVERVIEW = (
    "scenario string, report string, region string, sales_period string, number_month bigint, "
    "city string, count_advert bigint, removal_advert bigint, avg_cost_per_square_meter double"
)


def default_scenarios(market: Market) -> dict[str, Market]:
    """Return the default scenarios derived from `market`.

    `standard` is unchanged, `strict` removes more outliers, and `wide` removes very few outliers
    and uses longer sales periods.
    """
    wide = replace(
        market,
        upper_percentile=0.999,
        lower_percentile=0.001,
        sales_periods=(
            Range("quarter", 0, 90),
            Range("year", 90, 365),
            Range("longer", 365),
        ),
        metro_label="capital",
        province_label="outskirts",
    )
    strict = replace(market, upper_percentile=0.95, lower_percentile=0.05)
    return {"standard": market, "strict": strict, "wide": wide}


def run_housing_scenarios(
    spark: SparkSession, folder: str, output: str, scenarios: Mapping[str, Market]
) -> DataFrame:
    """Write each scenario's three reports to `<output>/<scenario>` and return their key metrics.

    The result has one row per report row, with nulls for columns missing from that report.
    Outlier bounds for all scenarios are computed in shared scans of the flats table.
    """
    source_dfs = read_tables(spark, folder, *HOUSING_TABLES)
    bounds = compute_outlier_bounds(source_dfs[0], *scenarios.values())
    overview_dfs = [spark.createDataFrame([], _OVERVIEW).limit(0)]
    for scenario, market in scenarios.items():
        builders = housing_reports(listing_facts(*source_dfs, market, bounds), market)
        for name, report_df in publish_reports(
            spark, builders, f"{output}/{scenario}"
        ).items():
            metrics_df = (
                _select_monthly_metrics(report_df)
                if name == "listing_seasonality"
                else report_df
            )
            metrics_df = metrics_df.withColumns(
                {"scenario": lit(scenario), "report": lit(name)}
            )
            overview_dfs.append(metrics_df.to(overview_dfs[0].schema))
    return reduce(DataFrame.union, overview_dfs)


def _select_monthly_metrics(seasonality_df: DataFrame) -> DataFrame:
    return seasonality_df.select(
        coalesce("posted_number_month", "removed_number_month").alias("number_month"),
        col("posted_count_advert").alias("count_advert"),
        col("removed_count_advert").alias("removal_advert"),
        col("posted_avg_cost_per_square_meter").alias("avg_cost_per_square_meter"),
    )
