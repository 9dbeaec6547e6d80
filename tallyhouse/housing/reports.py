"""The three standard housing market reports and related analyses.

All take `facts`, the output of `listings.listing_facts`. Average price per square metre is the
unweighted mean of each listing's price per square metre.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lit,
    median,
    mode,
    row_number,
    when,
)

from tallyhouse.functions.aggregates import alias_columns, window_total
from tallyhouse.functions.arithmetic import ratio, rounded_ratio
from tallyhouse.functions.conditions import bucket_by_ranges, all_not_null, map_labels
from tallyhouse.housing.listings import DEFAULT_MARKET, Market, filter_town_listings
from tallyhouse.operators.reshaping import stack
from tallyhouse.operators.summaries import seasonal_profile

# Low-cardinality integers, so the aggregation state for an exact median or mode stays small.
_COUNT_FEATURES = (
    "rooms",
    "balcony",
    "floors_total",
    "parks_around3000",
    "ponds_around3000",
)
_FLAGS = ("is_apartment", "open_plan")
# Maps each event's column prefix in the seasonality report to its side of the market.
_EVENT_PREFIXES = {"posted": "sellers", "removed": "buyers"}


def listing_duration_profile(
    facts: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Summarize closed town listings by sales period and region, shortest period first.

    Every share is a fraction of the total across all groups, not a rate within the group.
    Durations outside all periods are grouped last, with a null `mode_rooms`.
    """
    period_order = {
        period.label: index for index, period in enumerate(market.sales_periods)
    }
    aggregated = (
        filter_town_listings(facts, market, "days_exposition")
        .groupBy("sales_period", "region")
        .agg(
            count("*").alias("count_advert"),
            *alias_columns(_avg_flat_metrics()),
            mode("rooms", deterministic=True).cast("bigint").alias("mode_rooms"),
            *(
                median(feature).alias(f"median_{feature}")
                for feature in _COUNT_FEATURES
            ),
            *(F.sum(flag).alias(flag) for flag in _FLAGS),
        )
    )
    return aggregated.select(
        "sales_period",
        "region",
        "count_advert",
        _share_of_total("count_advert").alias("share_advert"),
        *_avg_flat_metrics(),
        when(all_not_null("sales_period"), col("mode_rooms")).alias("mode_rooms"),
        *(f"median_{feature}" for feature in _COUNT_FEATURES),
        *(_share_of_total(flag).alias(f"share_{flag}") for flag in _FLAGS),
    ).orderBy(map_labels("sales_period", period_order).asc_nulls_last(), "region")


def sale_speed_mix(facts: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Return each region's distribution of closed town listings across sales periods."""
    share = ratio("count_advert", window_total("count_advert", "region"))
    return (
        filter_town_listings(facts, market, "days_exposition")
        .groupBy("region", "sales_period")
        .agg(count("*").alias("count_advert"))
        .withColumn("share_in_region", share)
    )


def listing_seasonality(facts: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Compare postings and removals of town listings by calendar month.

    Only the posting date must fall in the market's complete years; removals count in any year.
    """
    listings = filter_town_listings(facts, market).filter(
        market.posted_in_whole_years()
    )
    dates = {"posted": col("first_day_exposition"), "removed": col("removed_on")}
    events = stack(
        listings, "event", {event: {"day": day} for event, day in dates.items()}, ["*"]
    )
    monthly = seasonal_profile(events, "day", _avg_flat_metrics(), by=["event"])
    columns = [
        F.max(when(col("event") == event, value)).alias(name)
        for event in _EVENT_PREFIXES
        for name, value in _season_columns(event, col("count_all")).items()
    ]
    return (
        monthly.groupBy("number_month")
        .agg(*columns)
        .orderBy("number_month")
        .drop("number_month")
    )


def listing_seasonality_as_written(
    facts: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Reproduce the legacy seasonality report, only for reconciling published figures.

    The removal columns repeat the posting metrics, with shares divided by total removals, so they
    do not reflect buyer activity. Use `listing_seasonality` for that.
    """
    listings = filter_town_listings(facts, market).filter(
        market.posted_in_whole_years()
    )
    metrics = {**_avg_flat_metrics(), "closed": count("days_exposition")}
    monthly = seasonal_profile(listings, "first_day_exposition", metrics)
    return monthly.select(
        *alias_columns(_season_columns("posted", col("count_all"))),
        *alias_columns(_season_columns("removed", window_total("closed"))),
    ).orderBy("posted_number_month")


def locality_market(facts: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Report volume, sell-through, price and time on market by province locality, largest first.

    Localities below `market.min_listings` are omitted but still count in flag share denominators.
    """
    return (
        _aggregate_province_localities(facts, market)
        .select(
            "city",
            "count_advert",
            "removal_advert",
            rounded_ratio("removal_advert", "count_advert").alias(
                "share_removal_advert"
            ),
            *_avg_flat_metrics(),
            *(_share_of_total(flag).alias(f"share_{flag}") for flag in _FLAGS),
            F.round("mean_days", 2).alias("avg_days_exposition"),
            bucket_by_ranges("mean_days", market.sales_periods, "on_sale").alias(
                "sales_period"
            ),
        )
        .filter(col("count_advert") >= market.min_listings)
        .orderBy(desc("count_advert"), "city")
    )


def fast_small_localities(
    facts: DataFrame, market: Market = DEFAULT_MARKET, top_n: int = 3
) -> DataFrame:
    """Return smaller province localities that sell faster than all of the `top_n` by volume."""
    rank = col("volume_rank")
    mean_days = col("mean_days")
    volume_window = Window.orderBy(desc("count_advert"), "city")
    return (
        _aggregate_province_localities(facts, market)
        .filter(col("count_advert") >= market.min_listings)
        .withColumn("volume_rank", row_number().over(volume_window).cast("bigint"))
        .withColumn(
            "to_beat", F.min(when(rank <= top_n, mean_days)).over(volume_window)
        )
        .filter((rank > top_n) & (mean_days < col("to_beat")))
        .select(
            "city",
            "volume_rank",
            "count_advert",
            mean_days.alias("avg_days_exposition"),
        )
    )


def threshold_coverage(facts: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Count the province localities and listings retained at each minimum size threshold.

    The thresholds are every observed locality size and `market.min_listings`.
    """
    sizes = _aggregate_province_localities(facts, market).select(
        col("count_advert").alias("min_count"), lit(1).alias("localities")
    )
    market_threshold = facts.sparkSession.range(1).select(
        lit(market.min_listings), lit(0)
    )
    cumulative_window = Window.orderBy(desc("min_count"))
    listing_count = col("min_count") * col("localities")
    retained_count = F.sum(listing_count).over(cumulative_window)
    return (
        sizes.union(market_threshold)
        .groupBy("min_count")
        .agg(F.sum("localities").alias("localities"))
        .select(
            "min_count",
            F.sum("localities").over(cumulative_window).alias("localities_kept"),
            retained_count.alias("listings_kept"),
            ratio(retained_count, window_total(listing_count)).alias("share_kept"),
        )
    )


def _aggregate_province_localities(facts: DataFrame, market: Market) -> DataFrame:
    """Aggregate by city name, excluding the metro city. Row count is bounded by the city table."""
    return (
        facts.filter(col("city") != market.metro_city)
        .groupBy("city")
        .agg(
            count("*").alias("count_advert"),
            count("days_exposition").alias("removal_advert"),
            avg("days_exposition").alias("mean_days"),
            *alias_columns(_avg_flat_metrics()),
            *(F.sum(flag).alias(flag) for flag in _FLAGS),
        )
    )


def _avg_flat_metrics() -> dict[str, Column]:
    metrics = ("cost_per_square_meter", "total_area")
    return {f"avg_{metric}": F.round(avg(metric)) for metric in metrics}


def _share_of_total(metric: str) -> Column:
    return rounded_ratio(metric, window_total(metric))


def _season_columns(event: str, denominator: Column) -> dict[str, Column]:
    columns = {
        "side": lit(_EVENT_PREFIXES[event]),
        "number_month": col("number_month"),
        "count_advert": col("count_rows"),
        "share_advert": rounded_ratio("count_rows", denominator),
        **{name: col(name) for name in _avg_flat_metrics()},
        "rank_month": col("rank_month"),
    }
    return {f"{event}_{name}": value for name, value in columns.items()}
