"""Listing supply over time: yearly data coverage, peak months and active inventory."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lead,
    lit,
    nullif,
    pmod,
    sequence,
    struct,
    when,
    year,
)

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.dates import month_index, truncate_date
from tallyhouse.housing.listings import DEFAULT_MARKET, Market, timed_listings
from tallyhouse.operators.reshaping import stack
from tallyhouse.operators.summaries import seasonal_profile
from tallyhouse.sources.scratch import materialize


def posting_year_coverage(advertisement: DataFrame) -> DataFrame:
    """Report posting date coverage by year. A year is complete if every month has postings."""
    daily_counts = advertisement.groupBy(
        col("first_day_exposition").alias("day")
    ).count()
    return (
        daily_counts.groupBy(year("day").cast("bigint").alias("posting_year"))
        .agg(
            F.sum("count").alias("count_advert"),
            F.min("day").alias("first_posted"),
            F.max("day").alias("last_posted"),
            count_distinct(F.month("day")).alias("months_present"),
            F.count("day").alias("days_present"),
        )
        .withColumn("is_whole", col("months_present") == 12)
    )


def regional_seasonality(
    facts: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Summarize volume, price and time on market by region and calendar month of posting."""
    metrics = {
        "avg_cost_per_square_meter": avg("cost_per_square_meter"),
        "avg_days_exposition": avg("days_exposition"),
    }
    postings = facts.filter(market.posted_in_whole_years())
    return seasonal_profile(
        postings, "first_day_exposition", metrics, by=["region"]
    ).select(
        "region",
        "number_month",
        col("count_rows").alias("count_advert"),
        ratio("count_rows", "count_all").alias("share_advert"),
        *metrics,
        "rank_month",
    )


def locality_peak_months(
    facts: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Find each city's peak calendar month for postings and for removals.

    Cities below `market.min_listings` are excluded, and ties resolve to the earlier month.
    `lag_months` is the number of months from the posting peak forward to the removal peak.
    """

    def build_peak_columns(event: str) -> list[Column]:
        count = nullif(col(event), lit(0))
        month = F.min(when(count > 0, struct(-count, "month")))["month"]
        return [
            month.cast("bigint").alias(f"{event}_month"),
            F.max(count).alias(f"{event}_count"),
        ]

    listings = facts.filter(col("city_id").isNotNull() & market.posted_in_whole_years())
    return (
        _count_monthly_events(listings, F.month("day"))
        .groupBy("city_id")
        .agg(
            F.sum("posted").alias("count_advert"),
            *build_peak_columns("posted"),
            *build_peak_columns("removed"),
        )
        .filter(col("count_advert") >= market.min_listings)
        .withColumn(
            "lag_months", pmod(col("removed_month") - col("posted_month"), lit(12))
        )
    )


def active_inventory(flats: DataFrame, advertisement: DataFrame) -> DataFrame:
    """Return a gap-filled monthly series of postings, removals and open listings per city.

    Each series runs from the city's first posting to the latest posting across all cities.
    `months_of_supply` is the month-end open listing count divided by that month's removals.
    """
    listings = timed_listings(flats, advertisement, "city_id")
    monthly_counts = materialize(
        _count_monthly_events(listings, truncate_date("month", "day"))
    )
    last_month = monthly_counts.filter(col("posted") > 0).agg(F.max("month")).scalar()
    city_window = Window.partitionBy("city_id").orderBy("month")
    next_month = coalesce(lead("month").over(city_window), add_months("last_month", 1))
    gap_months = (month_index(next_month) - month_index("month") - 1).cast("int")
    has_events = col("offset") == 0
    return (
        monthly_counts.withColumn("last_month", last_month)
        .filter(col("month") <= col("last_month"))
        .withColumn(
            "open_at_end", F.sum(col("posted") - col("removed")).over(city_window)
        )
        .withColumn("quiet_months", gap_months)
        .withColumn("offset", explode(sequence(lit(0), "quiet_months")))
        .select(
            "city_id",
            add_months("month", col("offset")).alias("month_start"),
            when(has_events, col("posted")).otherwise(0).alias("posted"),
            when(has_events, col("removed")).otherwise(0).alias("removed"),
            "open_at_end",
        )
        .withColumn("months_of_supply", ratio("open_at_end", "removed"))
    )


def _count_monthly_events(listings: DataFrame, month: Column) -> DataFrame:
    """Count postings and removals by city and `month`, an expression over the `day` column."""
    dates = {
        True: {"day": col("first_day_exposition")},
        False: {"day": col("removed_on")},
    }
    is_posting = col("is_posting")
    return (
        stack(listings, "is_posting", dates, keep=["city_id"])
        .filter(col("day").isNotNull())
        .groupBy("city_id", month.alias("month"))
        .agg(
            count_if(is_posting).alias("posted"), count_if(~is_posting).alias("removed")
        )
    )
