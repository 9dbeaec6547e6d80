"""Buyer analytics: spend shares, conversion funnels, RFM scores and spend concentration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, unix_date, when

from tallyhouse.functions.arithmetic import as_double, ratio
from tallyhouse.functions.dates import days_between
from tallyhouse.monetisation.purchases import (
    MIN_REGULAR_PURCHASES,
    buyer_totals,
    filter_paid_purchases,
)
from tallyhouse.operators import summaries
from tallyhouse.operators.ordering import quantile_segments, running_totals
from tallyhouse.operators.reshaping import stack
from tallyhouse.sources.scratch import materialize


def buyer_rhythm(purchases: DataFrame) -> DataFrame:
    """Return each buyer's first and last purchase dates and mean days between purchases."""
    return summaries.mean_event_gap(
        filter_paid_purchases(purchases, "id", "date"), "id", "date"
    )


def spend_shares(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Return each registered buyer's share of spend within their race and overall."""
    buyers = (
        buyer_totals(filter_paid_purchases(purchases))
        .join(players, "id")
        .select("id", "race_id", "sum_buy")
    )
    return summaries.share_of_total(buyers, "sum_buy", within=["race_id"]).select(
        "id",
        "race_id",
        as_double("sum_buy"),
        col("group_rows").alias("race_buyers"),
        col("group_total").cast("double").alias("race_sum_buy"),
        col("share_of_group").alias("share_of_race"),
        "share_of_all",
    )


def player_funnel(
    players: DataFrame, purchases: DataFrame, min_purchases: int = MIN_REGULAR_PURCHASES
) -> DataFrame:
    """Count players per race at each funnel stage, from registration to regular paying buyer."""
    stages = {
        "registered": lit(True),
        "buyer": col("count_buy") >= 1,
        "repeat": col("count_buy") >= 2,
        "regular": col("count_buy") >= min_purchases,
        "paying_regular": col("payer") == 1,
    }
    player_totals = players.join(
        buyer_totals(filter_paid_purchases(purchases)), "id", "left"
    )
    funnel = summaries.conversion_funnel(player_totals, stages, by=["race_id"])
    return funnel.withColumnRenamed("reached", "count_users")


def rfm_scores(purchases: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each buyer's recency, frequency and spend in equal-sized buckets, with 1 the worst.

    Recency is relative to the latest purchase across all buyers. On ties, the smaller id ranks lower.
    """
    buyers = materialize(
        buyer_totals(filter_paid_purchases(purchases, "id", "date")).select(
            "id", "last_day", "count_buy", "sum_buy"
        )
    )
    metrics = {
        "recency_score": unix_date("last_day"),
        "frequency_score": col("count_buy"),
        "spend_score": col("sum_buy"),
    }
    cases = {i: {"merit": metric} for i, metric in enumerate(metrics.values())}
    segments = quantile_segments(
        stack(buyers, "measure", cases, keep=["id"]),
        order=["merit", "id"],
        labels=range(1, num_buckets + 1),
        by=["measure"],
    )
    scores = segments.groupBy("id").agg(
        *(
            F.max(when(col("measure") == i, col("segment"))).cast("bigint").alias(name)
            for i, name in enumerate(metrics)
        )
    )
    return buyers.join(scores, "id").select(
        "id",
        days_between("last_day", buyers.agg(F.max("last_day")).scalar()).alias(
            "recency_days"
        ),
        "count_buy",
        as_double("sum_buy"),
        *metrics,
    )


def spend_concentration(purchases: DataFrame) -> DataFrame:
    """Rank buyers by descending spend, with the cumulative share of buyers and spend at each rank."""
    buyers = buyer_totals(filter_paid_purchases(purchases, "id")).select(
        "id", "sum_buy"
    )
    measures = {"buyers": lit(1), "spend": col("sum_buy")}
    return running_totals(buyers, [desc("sum_buy"), "id"], measures).select(
        "id",
        as_double("sum_buy"),
        col("running_buyers").alias("spend_rank"),
        ratio("running_buyers", "total_buyers").alias("buyer_share"),
        ratio("running_spend", "total_spend").alias("cumulative_spend_share"),
    )
