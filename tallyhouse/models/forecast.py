"""Forecast of next year's postings by locality and month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    greatest,
    lit,
    make_date,
    posexplode,
    when,
)

from tallyhouse.functions.aggregates import alias_columns, sum_or_zero
from tallyhouse.housing.listings import listings
from tallyhouse.operators.joins import with_constants
from tallyhouse.sources.scratch import materialize

# Posting count at which a city's trend and seasonality get the same weight as the market's.
_POSTINGS_FOR_EQUAL_WEIGHT = 20_000


def posting_forecast(
    flats: DataFrame,
    advertisement: DataFrame,
    year: int = 2018,
    history_years: int = 3,
    min_postings: int = 20,
) -> DataFrame:
    """Return forecast and actual monthly postings in `year` for each city with enough history.

    The annual total is extrapolated from a linear trend in past annual totals, then allocated to
    months by historical seasonality. Both estimates are shrunk towards the market-wide ones, more
    strongly for smaller cities, since low monthly counts are mostly noise.
    """
    posted_on = col("first_day_exposition")
    in_history = F.year(posted_on).between(year - history_years, year - 1)
    # Weight each past posting by its contribution to the least-squares prediction for `year`.
    centred_year = F.year(posted_on) - (year - (history_years + 1) / 2)
    trend_weight = (1 + 6 * centred_year / max(1, history_years - 1)) / history_years
    monthly_totals = materialize(
        listings(flats, advertisement, "city_id")
        .filter(F.year(posted_on).between(year - history_years, year))
        .groupBy("city_id", F.month(posted_on).alias("month"))
        .agg(
            count_if(in_history).alias("past"),
            F.sum(when(in_history, trend_weight)).alias("trend"),
            count_if(~in_history).alias("actual"),
        )
    )

    def sum_by_month(measure: str) -> Column:
        monthly_values = (
            when(col("month") == month, col(measure)) for month in range(1, 13)
        )
        return array(*map(sum_or_zero, monthly_values))

    history_aggs = {
        "past": F.sum("past"),
        "trend": F.sum("trend"),
        "season": sum_by_month("past"),
    }
    market = monthly_totals.agg(
        *(value.alias(f"market_{name}") for name, value in history_aggs.items())
    )
    cities = monthly_totals.groupBy("city_id").agg(
        *alias_columns(history_aggs), sum_by_month("actual").alias("actuals")
    )

    def smooth_rate(city_value: Column, market_value: Column) -> Column:
        prior = market_value / col("market_past") * _POSTINGS_FOR_EQUAL_WEIGHT
        return (city_value + prior) / (col("past") + _POSTINGS_FOR_EQUAL_WEIGHT)

    annual_total = col("past") * smooth_rate(col("trend"), col("market_trend"))
    monthly_share = smooth_rate(get("season", "index"), get("market_season", "index"))
    return (
        with_constants(cities.filter(col("past") >= max(1, min_postings)), market)
        .select("*", posexplode("actuals").alias("index", "actual"))
        .select(
            "city_id",
            make_date(lit(year), col("index") + 1, lit(1)).alias("month_start"),
            "actual",
            greatest(annual_total * monthly_share, lit(0.0)).alias("forecast"),
        )
    )
