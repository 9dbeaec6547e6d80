"""Purchase amount analysis: micro purchases, price floors and outliers."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tallyhouse.functions.aggregates import sum_or_zero
from tallyhouse.functions.arithmetic import as_double, ratio
from tallyhouse.monetisation.purchases import MICRO_AMOUNT, filter_paid_purchases
from tallyhouse.operators import summaries
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.quantiles import distribution, median, percentile
from tallyhouse.sources.scratch import materialize

PRICE_FLOORS = tuple(map(Decimal, ("0.10", "0.50", "1.00", "5.00", "10.00")))


def micro_purchase_share(
    purchases: DataFrame, max_amount: Decimal | int = MICRO_AMOUNT
) -> DataFrame:
    """Return the number of micro purchases and their share of paid purchases and of spend."""
    is_micro = col("amount") <= max_amount
    micro_spend = sum_or_zero(when(is_micro, col("amount")))
    return filter_paid_purchases(purchases).agg(
        count("*").alias("count_pay"),
        count_if(is_micro).alias("count_micro"),
        ratio(count_if(is_micro), count("*")).alias("share_micro"),
        ratio(micro_spend, F.sum("amount")).alias("share_micro_amount"),
    )


def item_amount_profile(purchases: DataFrame) -> DataFrame:
    """Profile all amounts per item: counts, sum, range, mean, exact median and standard deviation."""
    statistics = ("sum", "min", "max", "avg", "median", "stddev")
    return summaries.numeric_profile(purchases, "amount", by=["item_code"]).select(
        "item_code",
        "count_rows",
        "count_known",
        *(col(name).cast("double").alias(f"{name}_amount") for name in statistics),
    )


def minimum_price_impact(
    purchases: DataFrame, floors: Sequence[Decimal] = PRICE_FLOORS
) -> DataFrame:
    """Summarise the purchases, spend and buyers strictly below each price floor.

    `buyers_touched` counts buyers with any purchase below the floor; `buyers_lost` counts those
    whose purchases are all below it.
    """
    buyer_aggs = [count("*").alias("purchases")]
    floor_aggs = []
    for i, floor in enumerate(floors):
        count_col, spend_col = f"count_{i}", f"spend_{i}"
        amount_below = when(col("amount") < floor, col("amount"))
        buyer_aggs += [
            count(amount_below).alias(count_col),
            F.sum(amount_below).alias(spend_col),
        ]
        buyer_purchases_below = when(col("id").isNotNull(), col(count_col))
        floor_aggs.append(
            struct(
                lit(floor).cast("decimal(18,2)").alias("min_amount"),
                sum_or_zero(count_col).alias("count_below"),
                sum_or_zero(spend_col).alias("sum_below"),
                count_if(buyer_purchases_below > 0).alias("buyers_touched"),
                count_if(buyer_purchases_below == col("purchases")).alias(
                    "buyers_lost"
                ),
                ratio(F.sum(count_col), F.sum("purchases")).alias("share_below"),
            )
        )
    buyers = filter_paid_purchases(purchases).groupBy("id").agg(*buyer_aggs)
    impact = buyers.agg(array(*floor_aggs).alias("floors")).select(inline("floors"))
    return impact.withColumn("sum_below", as_double("sum_below"))


def purchase_amount_outliers(purchases: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Return purchases above their item's amount `quantile`, with the ratio to the item's median."""
    sales = filter_paid_purchases(purchases, "item_code")
    item_stats = materialize(
        distribution(sales, "amount", by=["item_code"])
        .groupBy("item_code")
        .agg(
            percentile("amount", quantile).alias("amount_limit"),
            median("amount").alias("median"),
        )
    )
    return (
        sales.join(broadcast_if_small(item_stats), "item_code")
        .filter(col("amount") > col("amount_limit"))
        .select(
            "id",
            "item_code",
            "amount",
            col("date").alias("purchased_at"),
            "amount_limit",
            ratio("amount", "median").alias("times_median"),
        )
    )
