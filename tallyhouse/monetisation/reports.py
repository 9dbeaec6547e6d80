"""The eight standard reports on the game's economy."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
)

from tallyhouse.functions.arithmetic import rounded_ratio
from tallyhouse.functions.conditions import map_labels
from tallyhouse.monetisation.purchases import (
    FREQUENCY_TIERS,
    MIN_REGULAR_PURCHASES,
    filter_paid_purchases,
)
from tallyhouse.operators import summaries
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.ordering import quantile_segments

PAYER_LABELS = {0: "non_paying", 1: "paying"}


def payer_share(players: DataFrame) -> DataFrame:
    """Return player and payer counts, and the payer share among players with a non-null flag."""
    return summaries.flag_rate(players, "payer").select(
        col("count_rows").alias("total_users"),
        col("count_flagged").alias("count_payer"),
        col("flag_rate").alias("share_payer_users"),
    )


def payer_share_by_segment(players: DataFrame, race: DataFrame) -> DataFrame:
    """Return the payer share per race name, largest race first, excluding unknown races."""
    return (
        summaries.flag_rate(players, "payer", by=["race_id"])
        .join(race, "race_id")
        .groupBy("race")
        .agg(
            F.sum("count_rows").alias("total_users"),
            F.sum("count_flagged").alias("payer_users"),
            rounded_ratio(F.sum("count_flagged"), F.sum("count_known")).alias(
                "share_payer_users"
            ),
        )
        .orderBy(desc("total_users"))
    )


def purchase_amount_stats(purchases: DataFrame) -> DataFrame:
    """Summarise all amounts, including zero and negative values. The count includes nulls."""
    return summaries.numeric_profile(purchases, "amount").select(
        col("count_rows").alias("count_amount"),
        *(
            col(name).cast("double").alias(f"{name}_amount")
            for name in ("sum", "max", "min")
        ),
        rounded_ratio("sum", "count_known").alias("avg_amount"),
        F.round("median", 2).cast("double").alias("median_amount"),
        # The inner round removes floating-point error that would round an exact half cent down.
        F.round(F.round("stddev", 11), 2).alias("stddev_amount"),
    )


def zero_purchase_share(purchases: DataFrame) -> DataFrame:
    """Return the count of zero-amount purchases and their share of non-null amounts."""
    zero_count = count_if(col("amount") == 0)
    return purchases.agg(
        zero_count.alias("zero_amount"),
        rounded_ratio(zero_count, count("amount"), places=5).alias("share_zero_amount"),
    )


def payer_activity(
    players: DataFrame, buyers: DataFrame, labels: Mapping[int, str] = PAYER_LABELS
) -> DataFrame:
    """Return average purchases and spend per registered buyer, by payer flag.

    `buyers` is the output of `buyer_totals`.
    """
    averages = summaries.per_entity_averages(
        buyers.join(players, "id"), ["payer"], "count_buy", "sum_buy", places=2
    )
    return averages.select(
        map_labels("payer", labels).alias("payer"),
        col("entities").alias("count_users"),
        col("events_per_entity").alias("avg_count_per_user"),
        col("value_per_entity").alias("avg_sum_per_user"),
    )


def item_popularity(purchases: DataFrame, item_catalog: DataFrame) -> DataFrame:
    """Return each catalogue item's sales count, sales share and buyer share, best seller first.

    Unsold items have null shares. Sales of uncatalogued items only contribute to the totals.
    """
    sales = summaries.distinct_reach(
        filter_paid_purchases(purchases), "item_code", "id"
    )
    return (
        join_null_safe(item_catalog, sales, ["item_code"], "left")
        .select(
            "game_items",
            coalesce("events", lit(0)).alias("count_pay"),
            (col("events") / col("all_events")).alias("share_per_item"),
            col("reach").alias("share_users_pay_item"),
        )
        .orderBy(desc("count_pay"))
    )


def segment_activity(
    players: DataFrame, buyers: DataFrame, race: DataFrame
) -> DataFrame:
    """Return conversion and spend metrics for each race with at least one paying buyer.

    `buyers` is the output of `buyer_totals`. `share_payer_users` is relative to the race's buyer
    count, and `avg_price_item_per_user` is the mean amount per purchase.
    """
    race_totals = (
        players.join(buyers, "id", "left")
        .groupBy("race_id")
        .agg(
            count("*").alias("players"),
            count("count_buy").alias("buyers"),
            count_if((col("payer") == 1) & (col("count_buy") > 0)).alias(
                "paying_buyers"
            ),
            F.sum("count_buy").alias("purchases"),
            F.sum("sum_buy").alias("spend"),
        )
        .filter(col("paying_buyers") > 0)
    )
    return race_totals.join(race, "race_id").select(
        "race",
        col("players").alias("count_total_id"),
        col("buyers").alias("count_users_buy_item"),
        rounded_ratio("buyers", "players").alias("share_users_buy_item"),
        rounded_ratio("paying_buyers", "buyers").alias("share_payer_users"),
        rounded_ratio("purchases", "buyers").alias("avg_count_buy_per_user"),
        rounded_ratio("spend", "buyers").alias("avg_sum_buy_per_user"),
        rounded_ratio("spend", "purchases").alias("avg_price_item_per_user"),
    )


def frequency_tiers(
    buyers: DataFrame,
    min_purchases: int = MIN_REGULAR_PURCHASES,
    labels: Sequence[str] = FREQUENCY_TIERS,
) -> DataFrame:
    """Rank regular buyers by mean days between purchases and assign equal-sized tiers.

    `buyers` is the output of `buyer_totals`. Ties are broken by the lowest id, and null gaps and
    ids sort last.
    """
    regular_buyers = buyers.filter(col("count_buy") >= min_purchases).select(
        "id", col("count_buy").alias("count_amount"), "avg_count_day"
    )
    order_cols = [asc_nulls_last("avg_count_day"), asc_nulls_last("id")]
    tiers = quantile_segments(regular_buyers, order_cols, labels)
    return tiers.withColumnsRenamed({"position": "gap_rank", "segment": "rank_day"})


def purchase_frequency(
    players: DataFrame,
    buyers: DataFrame,
    min_purchases: int = MIN_REGULAR_PURCHASES,
    labels: Sequence[str] = FREQUENCY_TIERS,
) -> DataFrame:
    """Summarise buyers, payers and purchase frequency per tier, including closed accounts."""
    return (
        frequency_tiers(buyers, min_purchases, labels)
        .join(players, "id", "left")
        .groupBy("rank_day")
        .agg(
            count("id").alias("count_id"),
            F.sum("payer").alias("count_payer_users"),
            rounded_ratio(F.sum("payer"), count("id")).alias("share_payer_users"),
            rounded_ratio(F.sum("count_amount"), count("*")).alias(
                "avg_count_amount_per_user"
            ),
            F.round(avg("avg_count_day"), 2).alias("avg_count_day_per_user"),
        )
    )
