"""Asking prices per square metre: trends, comparables, outliers and a mix-adjusted index."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    first,
    lit,
    log,
    unix_date,
)

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.dates import month_index, truncate_date
from tallyhouse.housing.listings import priced_listings
from tallyhouse.operators.clipping import sigma_clip
from tallyhouse.operators.fixed_effects import period_effects
from tallyhouse.operators.joins import with_group_totals
from tallyhouse.operators.quantiles import group_medians
from tallyhouse.sources.scratch import materialize

_COST = "cost_per_square_meter"


def price_trend(flats: DataFrame, advertisement: DataFrame) -> DataFrame:
    """Compute the exact median cost by city and quarter, with QoQ and YoY ratios.

    A ratio is null if the comparison quarter has no listings.
    """
    listings_df = priced_listings(
        flats, advertisement, "city_id", "first_day_exposition"
    )
    listings_df = listings_df.withColumn(
        "quarter_start", truncate_date("quarter", "first_day_exposition")
    )
    quarterly_df = group_medians(listings_df, _COST, by=["city_id", "quarter_start"])
    quarterly_df = quarterly_df.withColumnsRenamed(
        {"count": "count_advert", "median": f"median_{_COST}"}
    )
    city_window = Window.partitionBy("city_id").orderBy(month_index("quarter_start"))

    def ratio_to_lagged(months: int) -> Column:
        lagged_median = first(f"median_{_COST}").over(
            city_window.rangeBetween(-months, -months)
        )
        return ratio(f"median_{_COST}", lagged_median)

    return quarterly_df.withColumns(
        {
            "ratio_to_previous": ratio_to_lagged(3),
            "ratio_to_year_before": ratio_to_lagged(12),
        }
    )


def comparable_prices(
    flats: DataFrame, advertisement: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Compare each listing's cost with the trailing average for its city and room count.

    Comparables are listings posted 1 to `lookback_days` days earlier. The window runs over daily
    totals to avoid a self-join. Flats and advertisements are joined once, and listings with hot
    keys are not shuffled again.
    """
    keys = ["city_id", "rooms", "first_day_exposition"]
    listings_df = materialize(
        priced_listings(flats, advertisement, *keys).select("id", *keys, _COST)
    )
    trailing_window = (
        Window.partitionBy("city_id", "rooms")
        .orderBy(unix_date("first_day_exposition"))
        .rangeBetween(-lookback_days, -1)
    )
    comparable_count = F.sum("listings").over(trailing_window)
    daily_stats_df = materialize(
        listings_df.groupBy(*keys)
        .agg(count("*").alias("listings"), F.sum(_COST).alias("costs"))
        .select(
            *keys,
            "listings",
            coalesce(comparable_count, lit(0)).alias("count_comparables"),
            ratio(F.sum("costs").over(trailing_window), comparable_count).alias(
                "avg_comparable_cost"
            ),
        )
    )
    return with_group_totals(listings_df, daily_stats_df, keys, size="listings").select(
        "id",
        _COST,
        "count_comparables",
        "avg_comparable_cost",
        ratio(_COST, "avg_comparable_cost").alias("price_ratio"),
    )


def price_outlier_clipping(
    flats: DataFrame, advertisement: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Summarize costs per city after sigma clipping on a log scale to remove mistyped prices.

    Large errors inflate the standard deviation and mask smaller ones, so clipping repeats until
    convergence.
    """
    costs_df = priced_listings(flats, advertisement, "city_id").select("city_id", _COST)
    aggregations = {
        "min_cost": F.min(_COST),
        "max_cost": F.max(_COST),
        "avg_cost": avg(_COST),
    }
    clipped_df = sigma_clip(
        costs_df, log(_COST), ["city_id"], aggregations, num_stddevs
    )
    return clipped_df.withColumnsRenamed(
        {"count_rows": "count_advert", "passes": "rounds"}
    )


def mix_adjusted_price_index(flats: DataFrame, advertisement: DataFrame) -> DataFrame:
    """Compute a monthly price index (first month = 100), controlling for city and room count.

    An unadjusted mean would rise whenever the share of small or metro flats increases.
    """
    strata = ["city_id", "rooms"]
    listings_df = priced_listings(
        flats, advertisement, *strata, "first_day_exposition"
    ).withColumns(
        {
            "log_cost": log(_COST),
            "month_start": truncate_date("month", "first_day_exposition"),
        }
    )
    return period_effects(listings_df, "log_cost", strata, "month_start").select(
        "month_start",
        col("count_rows").alias("count_advert"),
        (100 * exp("effect")).alias("price_index"),
    )
