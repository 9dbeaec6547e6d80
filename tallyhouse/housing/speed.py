"""Analyses of time on market and the features associated with it."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    grouping,
    product,
    when,
)

from tallyhouse.functions.aggregates import window_total
from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.conditions import all_of, bucket_by_ranges, map_labels
from tallyhouse.housing.listings import (
    DEFAULT_MARKET,
    FIRST_MONTH,
    SALES_PERIODS,
    Market,
    days_observed,
    filter_town_listings,
    listings,
    timed_listings,
    with_region,
)
from tallyhouse.operators.joins import with_constants
from tallyhouse.operators.quantiles import median, with_cumulative_counts
from tallyhouse.operators.statistics import rank_correlations
from tallyhouse.sources.scratch import materialize

DURATION_FEATURES = (
    "cost_per_square_meter",
    "total_area",
    "rooms",
    "balcony",
    "ceiling_height",
    "floors_total",
    "parks_around3000",
    "ponds_around3000",
)
SEGMENT_COLUMNS = (
    "city_id",
    "rooms",
    "balcony",
    "floors_total",
    "is_apartment",
    "open_plan",
)


def yearly_sales_periods(advertisement: DataFrame) -> DataFrame:
    """Return the distribution of listings across sales periods for each posting year.

    Open listings are labelled `on_sale`, which shows how incomplete a recent year's outcomes are.
    """
    period = when(col("days_exposition").isNull(), "on_sale").otherwise(
        bucket_by_ranges("days_exposition", SALES_PERIODS)
    )
    year = F.year("first_day_exposition").cast("bigint")
    share = ratio("count_advert", window_total("count_advert", "posting_year"))
    return (
        advertisement.groupBy(year.alias("posting_year"), period.alias("sales_period"))
        .agg(count("*").alias("count_advert"))
        .withColumn("share_in_year", share)
    )


def layout_liquidity(facts: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Roll up time-on-market metrics for town listings by region, room count and open plan.

    `group_level` distinguishes nulls in subtotal rows from nulls in the data.
    """
    keys = ["region", "rooms", "open_plan"]
    levels = {"region": keys[:1], "rooms": keys[:2], "layout": keys}
    level = map_labels(
        3 - grouping("rooms") - grouping("open_plan"), dict(enumerate(levels, 1))
    )
    durations = (
        filter_town_listings(facts, market)
        .groupingSets(
            [[*columns, "days_exposition"] for columns in levels.values()],
            *keys,
            "days_exposition",
        )
        .agg(
            level.alias("group_level"),
            count("*").alias("frequency"),
            F.sum("total_area").alias("area"),
        )
    )
    fast_count = when(FIRST_MONTH.holds("days_exposition"), col("frequency")).otherwise(
        0
    )
    return (
        with_cumulative_counts(durations, "days_exposition", by=["group_level", *keys])
        .groupBy("group_level", *keys)
        .agg(
            F.sum("frequency").alias("count_advert"),
            F.max("total_places").alias("removal_advert"),
            median("days_exposition").alias("median_days"),
            ratio(F.sum(fast_count), F.sum("frequency")).alias("share_up_to_1m"),
            ratio(F.sum("area"), F.sum("frequency")).alias("avg_total_area"),
        )
    )


def duration_drivers(facts: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Compute each feature's rank correlation with time on market, per region.

    Uses closed town listings. A positive correlation associates higher values with slower sales.
    """
    closed_listings = filter_town_listings(facts, market, "days_exposition")
    return rank_correlations(
        closed_listings, DURATION_FEATURES, "days_exposition", by=["region"]
    )


def market_segment_search(
    flats: DataFrame,
    advertisement: DataFrame,
    top_n: int = 50,
    min_listings: int = 20,
    max_features: int = 3,
) -> DataFrame:
    """Return the `top_n` segments, including ties, by excess sales within the first month.

    The excess is the observed count minus the count expected for the segment's size. A segment is
    defined by the values of up to `max_features` features; its other feature columns are null.
    """
    base_counts = materialize(
        listings(flats, advertisement, "days_exposition")
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            count("*").alias("listings"),
            count_if(FIRST_MONTH.holds("days_exposition")).alias("fast"),
        )
    )
    count_exprs = [
        F.sum("listings").alias("count_advert"),
        F.sum("fast").alias("count_fast"),
    ]
    grouping_sets = [
        list(columns)
        for size in range(1, max_features + 1)
        for columns in combinations(SEGMENT_COLUMNS, size)
    ]
    has_non_null_keys = all_of(
        (grouping(feature) == 1) | col(feature).isNotNull()
        for feature in SEGMENT_COLUMNS
    )
    segments = (
        base_counts.groupingSets(grouping_sets, *SEGMENT_COLUMNS)
        .agg(*count_exprs, has_non_null_keys.alias("is_segment"))
        .filter(col("is_segment") & (col("count_advert") >= min_listings))
    )
    totals = base_counts.agg(
        F.sum("listings").cast("decimal(18,0)").alias("all_listings"),
        F.sum("fast").cast("decimal(18,0)").alias("all_fast"),
    )
    # Scaling the excess by the total listing count gives an integer, so ties compare exactly.
    score = col("count_fast") * col("all_listings") - col("count_advert") * col(
        "all_fast"
    )
    scored = materialize(with_constants(segments, totals).withColumn("score", score))
    top_scores = (
        scored.orderBy(desc("score"))
        .limit(top_n)
        .agg(collect_list("score").alias("best"))
    )
    n_higher_scores = F.size(
        F.filter("best", lambda top_score: top_score > col("score"))
    )
    return (
        with_constants(scored, top_scores)
        .select(
            *SEGMENT_COLUMNS,
            "count_advert",
            "count_fast",
            ratio("score", "all_listings").alias("excess_fast"),
            (n_higher_scores + 1).cast("bigint").alias("segment_rank"),
        )
        .filter(col("segment_rank") <= top_n)
    )


def time_on_market_survival(
    flats: DataFrame,
    advertisement: DataFrame,
    city: DataFrame,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of days on market for each region.

    Open listings are right-censored at their observed duration. Excluding them would
    underestimate time on market.
    """
    durations = (
        timed_listings(with_region(flats, city, market), advertisement)
        .withColumn("day_count", days_observed(advertisement))
        .groupBy("region", "day_count")
        .agg(count("*").alias("listings"), count("days_exposition").alias("removed"))
    )
    window = Window.partitionBy("region")
    conditional_survival = 1 - col("removed") / col("at_risk")
    return (
        durations.withColumn(
            "at_risk", F.sum("listings").over(window.orderBy(desc("day_count")))
        )
        .filter(col("removed") > 0)
        .withColumn(
            "survival", product(conditional_survival).over(window.orderBy("day_count"))
        )
        .select("region", "day_count", "at_risk", "removed", "survival")
    )
