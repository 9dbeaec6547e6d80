"""Purchase count, spend and exact buyer count cubed by month, race, payer flag and item."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    grouping,
    row_number,
    when,
)

from tallyhouse.functions.arithmetic import as_double
from tallyhouse.functions.dates import truncate_date
from tallyhouse.monetisation.purchases import filter_paid_purchases
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.sizing import sized_for
from tallyhouse.sources.scratch import materialize

DIMENSIONS = ("month_start", "race_id", "payer", "item_code")


def purchase_cube(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Aggregate paid purchases over every grouping set of `DIMENSIONS`, named in `grouped_by`.

    Null is a valid dimension value, and dimensions outside the grouping set are also null. All 16
    sets are rolled up from the base cuboid to avoid replicating buyer-level rows for each set.
    """
    with sized_for(purchases, players):
        base_cuboid = materialize(_aggregate_base_cuboid(purchases, players))
    is_grouped = {name: grouping(name) == 0 for name in DIMENSIONS}
    grouping_label = concat_ws(
        ",", *(when(is_grouped[name], name) for name in DIMENSIONS)
    )
    buyer_count = (
        when(is_grouped["month_start"] & is_grouped["item_code"], F.sum("buyers"))
        .when(is_grouped["month_start"], F.sum("once_per_month"))
        .when(is_grouped["item_code"], F.sum("once_per_item"))
        .otherwise(F.sum("once"))
    )
    return (
        base_cuboid.cube(*DIMENSIONS)
        .agg(
            when(grouping_label == "", "total")
            .otherwise(grouping_label)
            .alias("grouped_by"),
            *_sum_aggregates(),
            buyer_count.alias("count_users"),
        )
        .select(
            "grouped_by", *DIMENSIONS, "count_buy", as_double("sum_buy"), "count_users"
        )
    )


def _aggregate_base_cuboid(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Aggregate purchases, spend, `buyers` and additive buyer counts by all four dimensions.

    Each buyer has one race and one payer flag, so distinct counts are additive across those.
    To roll up months and items, each buyer is also counted once per month, per item and overall.
    """

    def is_first_buyer_row(*partition_cols: str) -> Column:
        order_cols = [
            name for name in ("month_start", "item_code") if name not in partition_cols
        ]
        is_first = (
            row_number().over(
                Window.partitionBy("id", *partition_cols).orderBy(*order_cols)
            )
            == 1
        )
        return is_first & col("id").isNotNull()

    first_row_flags = {
        "once": is_first_buyer_row(),
        "once_per_month": is_first_buyer_row("month_start"),
        "once_per_item": is_first_buyer_row("item_code"),
    }
    return (
        filter_paid_purchases(purchases)
        .groupBy("id", truncate_date("month", "date").alias("month_start"), "item_code")
        .agg(count("*").alias("count_buy"), F.sum("amount").alias("sum_buy"))
        # Pre-aggregation limits skew: each account has at most one row per month and item.
        .repartition("id")
        .withColumns(first_row_flags)
        .join(broadcast_if_small(players), "id", "left")
        .groupBy(*DIMENSIONS)
        .agg(
            *_sum_aggregates(),
            count("id").alias("buyers"),
            *(count_if(flag).alias(flag) for flag in first_row_flags),
        )
    )


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("count_buy", "sum_buy")]
