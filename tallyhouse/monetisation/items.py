"""Item demand analyses: top sellers, unsold items, item affinity and preferences by race."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    struct,
)

from tallyhouse.functions.aggregates import window_total
from tallyhouse.functions.arithmetic import fraction_sort_key, ratio
from tallyhouse.functions.dates import days_between
from tallyhouse.monetisation.purchases import filter_paid_purchases
from tallyhouse.operators.gram import gram_matrix
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ordering import with_sequence_columns
from tallyhouse.sources.scratch import materialize


def demand_concentration(purchases: DataFrame, top_n: int = 2) -> DataFrame:
    """Return the `top_n` items by paid purchase count, with individual and cumulative shares."""
    sales = (
        filter_paid_purchases(purchases)
        .groupBy("item_code")
        .agg(count("*").alias("count_pay"))
    )
    total_sales = sales.agg(F.sum("count_pay")).scalar()
    # Sort the null item code last and filter it afterwards, so both uses of `sales` share a scan.
    order_cols = [col("item_code").isNull(), desc("count_pay"), "item_code"]
    top_items = (
        sales.orderBy(*order_cols).limit(top_n).filter(col("item_code").isNotNull())
    )
    rank_window = Window.orderBy(*order_cols)
    return top_items.withColumn("all_sales", total_sales).select(
        row_number().over(rank_window).cast("bigint").alias("item_rank"),
        "item_code",
        "count_pay",
        ratio("count_pay", "all_sales").alias("share_per_item"),
        ratio(F.sum("count_pay").over(rank_window), "all_sales").alias(
            "cumulative_share"
        ),
    )


def unsold_items(item_catalog: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return the catalogue items with no paid purchases."""
    sold_items = filter_paid_purchases(purchases).select("item_code").distinct()
    return item_catalog.join(sold_items, "item_code", "left_anti").select(
        "item_code", "game_items"
    )


def favourite_item(purchases: DataFrame, item_catalog: DataFrame) -> DataFrame:
    """Return each buyer's most purchased item and its share of their purchases.

    Ties are broken by the lowest item code.
    """
    counts = (
        filter_paid_purchases(purchases, "id", "item_code")
        .groupBy("id", "item_code")
        .count()
    )
    favourites = counts.groupBy("id").agg(
        F.min(struct(-col("count"), "item_code"))["item_code"].alias("item_code"),
        F.max("count").alias("count_pay"),
        ratio(F.max("count"), F.sum("count")).alias("share_of_buyer"),
        count("*").alias("distinct_items"),
    )
    return favourites.join(
        broadcast_if_small(item_catalog), "item_code", "left"
    ).select(
        "id", "item_code", "game_items", "count_pay", "share_of_buyer", "distinct_items"
    )


def item_affinity(purchases: DataFrame) -> DataFrame:
    """Compute affinity metrics for every pair of items with a common buyer.

    `lift` is 1 for items bought independently. `overlap` is the Jaccard similarity of the two
    items' buyer sets.
    """
    buyer_items = materialize(
        filter_paid_purchases(purchases, "id", "item_code")
        .select("id", "item_code")
        .distinct()
    )
    total_buyers = buyer_items.agg(count_distinct("id")).scalar()
    union_size = col("buyers_a") + col("buyers_b") - col("buyers_both")
    return _count_common_buyers(buyer_items).withColumns(
        {
            "lift": ratio("buyers_both", "buyers_a") * ratio(total_buyers, "buyers_b"),
            "overlap": ratio("buyers_both", union_size),
        }
    )


def next_item_transitions(purchases: DataFrame) -> DataFrame:
    """Compute the count, probability and mean gap in days of each item-to-next-item transition."""
    dated_purchases = filter_paid_purchases(
        purchases, "id", "item_code", "date"
    ).select("id", "date", "item_code")
    return (
        with_sequence_columns(dated_purchases, by=["id"], order=["date", "item_code"])
        .filter(col("previous").isNotNull())
        .withColumns(
            {"from_item": col("previous.item_code"), "to_item": col("item_code")}
        )
        .groupBy("from_item", "to_item")
        .agg(
            count("*").alias("transitions"),
            avg(days_between("previous.date", "date")).alias("avg_count_day"),
        )
        .select(
            "from_item",
            "to_item",
            "transitions",
            ratio("transitions", window_total("transitions", "from_item")).alias(
                "probability"
            ),
            "avg_count_day",
        )
    )


def race_item_preference(
    purchases: DataFrame,
    players: DataFrame,
    race: DataFrame,
    top_n: int = 5,
    min_purchases: int = 5,
) -> DataFrame:
    """Return each race's `top_n` items by lift (share within the race divided by overall share).

    Items that the race bought fewer than `min_purchases` times only contribute to the totals.
    """
    sales = materialize(
        filter_paid_purchases(purchases, "item_code")
        .groupBy("id", "item_code")
        .count()
        .join(players, "id")
        .groupBy("race_id", "item_code")
        .agg(F.sum("count").alias("count_pay"))
        .join(race, "race_id")
    )
    totals = {
        "race_sales": window_total("count_pay", "race_id"),
        "item_sales": window_total("count_pay", "item_code"),
        "all_sales": sales.agg(F.sum("count_pay")).scalar(),
    }
    # Within one race, lift is proportional to the race's share of the item's sales.
    lift_window = Window.partitionBy("race_id").orderBy(
        fraction_sort_key("count_pay", "item_sales").desc(), "item_code"
    )
    return (
        sales.withColumns(totals)
        .filter(col("count_pay") >= min_purchases)
        .select(
            "race_id",
            row_number().over(lift_window).cast("bigint").alias("item_rank"),
            "race",
            "item_code",
            "count_pay",
            (ratio("count_pay", "race_sales") / ratio("item_sales", "all_sales")).alias(
                "lift"
            ),
        )
        .filter(col("item_rank") <= top_n)
    )


def _count_common_buyers(buyer_items: DataFrame) -> DataFrame:
    """Count per-item and common buyers for each pair with `item_a` < `item_b`.

    `buyer_items` must contain distinct (`id`, `item_code`) rows.
    """
    cooccurrences = materialize(
        gram_matrix(buyer_items, "id", "item_code", lit(1)).select(
            col("left").alias("item_a"),
            col("right").alias("item_b"),
            col("product").cast("bigint").alias("buyers_both"),
        )
    )
    buyers_per_item = cooccurrences.filter(col("item_a") == col("item_b")).select(
        "item_a", "buyers_both"
    )
    return (
        cooccurrences.filter(col("item_a") < col("item_b"))
        .join(buyers_per_item.toDF("item_a", "buyers_a"), "item_a")
        .join(buyers_per_item.toDF("item_b", "buyers_b"), "item_b")
        .select("item_a", "item_b", "buyers_a", "buyers_b", "buyers_both")
    )
