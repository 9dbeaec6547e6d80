"""Statistical significance of differences between regions and between localities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    percentile,
    sqrt,
    struct,
    when,
)

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.housing.listings import DEFAULT_MARKET, Market, filter_town_listings
from tallyhouse.operators.bootstrap import bootstrap_means
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ordering import running_totals
from tallyhouse.operators.reshaping import stack
from tallyhouse.sources.scratch import materialize

COMPARISON_FEATURES = (
    "days_exposition",
    "cost_per_square_meter",
    "total_area",
    "rooms",
    "balcony",
    "ceiling_height",
    "floors_total",
    "parks_around3000",
    "ponds_around3000",
)
# The critical value of the two-sample Kolmogorov-Smirnov test at the 5% level.
_CRITICAL_VALUE = 1.358


def region_distribution_gap(
    facts: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Run a Kolmogorov-Smirnov test between regions for each feature of closed town listings.

    The gap is the province's empirical CDF minus the metro city's, so it is positive where the
    metro city's values are larger. Ties for the largest absolute gap resolve to the lowest value.
    """
    cases = {
        feature: {"value": col(feature).cast("double")}
        for feature in COMPARISON_FEATURES
    }
    is_metro = col("city").eqNullSafe(market.metro_city)
    histogram = (
        stack(
            filter_town_listings(facts, market, "days_exposition"),
            "feature",
            cases,
            ["city"],
        )
        .dropna(subset="value")
        .groupBy("feature", "value")
        .agg(count_if(is_metro).alias("metro"), count_if(~is_metro).alias("province"))
    )
    counts = {region: col(region) for region in ("metro", "province")}
    # Cross-multiply to compare gaps without floating-point error.
    gap = col("running_province").cast("decimal(19,0)") * col("total_metro")
    gap -= col("running_metro").cast("decimal(19,0)") * col("total_province")
    max_gaps = (
        running_totals(histogram, ["value"], counts, by=["feature"])
        .groupBy("feature", "total_metro", "total_province")
        .agg(F.min(struct(-F.abs(gap), "value", gap.alias("gap"))).alias("widest"))
    )
    n_metro = col("total_metro")
    n_province = col("total_province")
    largest_gap = ratio("widest.gap", n_metro.cast("double") * n_province)
    features = facts.sparkSession.range(1).select(
        explode(lit(list(cases))).alias("feature")
    )
    return features.join(max_gaps, "feature", "left").select(
        "feature",
        coalesce(n_metro, lit(0)).alias("n_metro"),
        coalesce(n_province, lit(0)).alias("n_province"),
        when(largest_gap.isNotNull(), col("widest.value")).alias("gap_at"),
        largest_gap.alias("largest_gap"),
        (
            F.abs(largest_gap)
            > _CRITICAL_VALUE * sqrt(ratio(lit(1), n_metro) + ratio(lit(1), n_province))
        ).alias("differs"),
    )


def locality_speed_confidence(
    facts: DataFrame,
    market: Market = DEFAULT_MARKET,
    top_n: int = 3,
    n_resamples: int = 2000,
) -> DataFrame:
    """Compute a 90% bootstrap confidence interval for mean time on market per province locality.

    `chance_faster` is the fraction of resamples in which the locality has a lower mean than all of
    the `top_n` by listing count. Localities below `market.min_listings` or with no closed listings
    are excluded.
    """
    days = col("days_exposition")
    frequency = col("frequency")
    province = facts.filter(col("city") != market.metro_city)
    histogram = materialize(
        province.groupBy("city", days).agg(count("*").alias("frequency"))
    )
    closed_count = F.sum(when(days.isNotNull(), frequency))
    localities = materialize(
        histogram.groupBy("city")
        .agg(
            F.sum(frequency).alias("listings"),
            closed_count.alias("removal_advert"),
            (F.sum(days * frequency) / closed_count).alias("avg_days_exposition"),
        )
        .filter((col("listings") >= market.min_listings) & (col("removal_advert") > 0))
    )
    top_localities = localities.orderBy(desc("listings"), "city").take(top_n)
    is_leader = col("city").isin([row.city for row in top_localities])

    durations = histogram.dropna().join(
        broadcast_if_small(localities), "city", "left_semi"
    )
    means = materialize(
        bootstrap_means(durations, "city", "days_exposition", n_resamples)
    )
    baseline = (
        means.filter(is_leader).groupBy("draw").agg(F.min("mean").alias("to_beat"))
    )
    prob_faster = avg((col("mean") < col("to_beat")).cast("int"))
    intervals = (
        means.join(broadcast(baseline), "draw")
        .groupBy("city")
        .agg(
            percentile("mean", 0.05).alias("low_days"),
            percentile("mean", 0.95).alias("high_days"),
            is_leader.alias("is_leader"),
            when(~is_leader, prob_faster).alias("chance_faster"),
        )
    )
    return localities.drop("listings").join(intervals, "city")
