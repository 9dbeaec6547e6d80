"""Base listing DataFrames and market configuration for the housing analyses.

A *listing* is a flat joined to its advertisement. It is *open* while `days_exposition` is null
and *closed* once it is set.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, datediff, when

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.conditions import Range, bucket_by_ranges, all_not_null
from tallyhouse.functions.dates import round_days
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.trimming import (
    PercentileLimit,
    within_bounds,
    percentile_bounds,
)

# Time-on-market buckets in days. Durations outside every range, such as 0 or 30.5, get no bucket.
FIRST_MONTH = Range("up_to_1m", 1, 30)
SALES_PERIODS = (
    FIRST_MONTH,
    Range("1_to_3m", 31, 90),
    Range("3_to_6m", 91, 180),
    Range("over_6m", 180),
)


@dataclass(frozen=True)
class Market:
    """Market configuration for the housing reports. Names must match exactly."""

    metro_city: str = "Velmarsk"
    town_type: str = "town"
    # Seasonality uses postings from complete years only, so every month is equally represented.
    first_day: date = date(2015, 1, 1)
    last_day: date = date(2018, 12, 31)
    # Localities with fewer listings are too noisy to report on.
    min_listings: int = 20
    # Percentile thresholds for outliers, computed over all flats.
    upper_percentile: float = 0.99
    lower_percentile: float = 0.01
    # Each duration is assigned to the first matching period.
    sales_periods: tuple[Range, ...] = SALES_PERIODS
    metro_label: str = "metro"
    province_label: str = "province"

    def posted_in_whole_years(self) -> Column:
        return col("first_day_exposition").between(self.first_day, self.last_day)

    def outlier_limits(self) -> dict[str, PercentileLimit]:
        return {
            "total_area_limit": PercentileLimit("total_area", self.upper_percentile),
            "rooms_limit": PercentileLimit("rooms", self.upper_percentile),
            "balcony_limit": PercentileLimit("balcony", self.upper_percentile),
            "ceiling_height_limit_h": PercentileLimit(
                "ceiling_height", self.upper_percentile
            ),
            "ceiling_height_limit_l": PercentileLimit(
                "ceiling_height", self.lower_percentile, upper=False
            ),
        }


DEFAULT_MARKET = Market()
OUTLIER_LIMITS = DEFAULT_MARKET.outlier_limits()


def compute_outlier_bounds(
    flats: DataFrame, *markets: Market
) -> dict[PercentileLimit, float | None]:
    """Compute exact outlier bounds for `markets`, or for the default market if none are given."""
    limits = (
        market.outlier_limits().values() for market in markets or [DEFAULT_MARKET]
    )
    return percentile_bounds(flats, list(dict.fromkeys(chain(*limits))))


def is_within_bounds(bounds: Mapping[PercentileLimit, float | None]) -> Column:
    """Check that a flat has a non-null area and is strictly within bounds. Other nulls pass."""
    return all_not_null("total_area") & within_bounds(bounds)


def filter_outlier_flats(
    flats: DataFrame,
    market: Market = DEFAULT_MARKET,
    bounds: Mapping[PercentileLimit, float | None] | None = None,
) -> DataFrame:
    """Drop outlier flats. Pass `bounds` from `compute_outlier_bounds` to avoid extra scans."""
    bounds = bounds or compute_outlier_bounds(flats, market)
    market_bounds = {limit: bounds[limit] for limit in market.outlier_limits().values()}
    return flats.filter(is_within_bounds(market_bounds))


def with_region(
    flats: DataFrame, city: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Add the `city` name and `region` columns. Unknown cities default to the province region."""
    is_metro = col("city") == market.metro_city
    region = when(is_metro, market.metro_label).otherwise(market.province_label)
    return flats.join(broadcast_if_small(city), "city_id", "left").withColumn(
        "region", region
    )


def listings(
    flats: DataFrame,
    advertisement: DataFrame,
    *required_cols: str,
    market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Join flats to advertisements and add `cost_per_square_meter`, `removed_on`, `sales_period`.

    Rows with a null in any of `required_cols` are dropped.
    """
    derived_cols = {
        "cost_per_square_meter": ratio("last_price", "total_area"),
        "removed_on": date_add("first_day_exposition", round_days("days_exposition")),
        "sales_period": bucket_by_ranges("days_exposition", market.sales_periods),
    }
    return (
        flats.join(advertisement, "id")
        .filter(all_not_null(*required_cols))
        .withColumns(derived_cols)
    )


def priced_listings(
    flats: DataFrame, advertisement: DataFrame, *required_cols: str
) -> DataFrame:
    """Return `listings` with a positive price and area."""
    is_valid = (col("last_price") > 0) & (col("total_area") > 0)
    return listings(flats, advertisement, *required_cols).filter(is_valid)


def timed_listings(
    flats: DataFrame, advertisement: DataFrame, *required_cols: str
) -> DataFrame:
    """Return `listings` with a posting date that are open or have a non-negative duration."""
    dated_df = listings(flats, advertisement, "first_day_exposition", *required_cols)
    return dated_df.filter(
        col("days_exposition").isNull() | (col("days_exposition") >= 0)
    )


def listing_facts(
    flats: DataFrame,
    advertisement: DataFrame,
    city: DataFrame | None = None,
    settlement_type: DataFrame | None = None,
    market: Market = DEFAULT_MARKET,
    bounds: Mapping[PercentileLimit, float | None] | None = None,
) -> DataFrame:
    """Return `listings` for non-outlier flats, enriched with names from any given lookup tables."""
    flats = filter_outlier_flats(flats, market, bounds)
    if city is not None:
        flats = with_region(flats, city, market)
    if settlement_type is not None:
        type_names_df = settlement_type.select(
            "type_id", col("type").alias("settlement_type")
        )
        flats = flats.join(broadcast_if_small(type_names_df), "type_id", "left")
    return listings(flats, advertisement, market=market)


def filter_town_listings(
    facts_df: DataFrame, market: Market, *required_cols: str
) -> DataFrame:
    """Filter listing facts to towns, dropping rows with a null in any of `required_cols`."""
    return facts_df.filter(
        (col("settlement_type") == market.town_type) & all_not_null(*required_cols)
    )


def days_observed(advertisement: DataFrame) -> Column:
    """Return whole days on market, censoring open listings at the dataset's latest posting date."""
    latest_posting_date = advertisement.agg(F.max("first_day_exposition")).scalar()
    days_open = datediff(latest_posting_date, "first_day_exposition")
    return coalesce(round_days("days_exposition"), days_open).cast("bigint")
