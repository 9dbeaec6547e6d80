"""Approximate dashboard metrics that shuffle compact sketches instead of buyer ids or amounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from tallyhouse.functions.aggregates import window_total
from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.dates import to_calendar_date, truncate_date
from tallyhouse.monetisation.purchases import filter_paid_purchases
from tallyhouse.operators.reshaping import stack
from tallyhouse.sources.scratch import materialize

# A sketch of 2^14 registers takes 16 KiB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def approx_item_reach(purchases: DataFrame) -> DataFrame:
    """Estimate each item's distinct buyer count and its share of all buyers."""
    item_sketches = materialize(
        filter_paid_purchases(purchases, "id", "item_code")
        .groupBy("item_code")
        .agg(*_sketch_aggregates())
    )
    total_buyers = item_sketches.agg(
        hll_sketch_estimate(hll_union_agg("buyers"))
    ).scalar()
    estimates = item_sketches.select(
        "item_code",
        "count_pay",
        hll_sketch_estimate("buyers").alias("buyers_estimate"),
        total_buyers.alias("all_buyers_estimate"),
    )
    reach = least(ratio("buyers_estimate", "all_buyers_estimate"), lit(1.0))
    return estimates.withColumn("reach_estimate", reach)


def daily_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Return the exact `count_pay` and a HyperLogLog sketch of `buyers` for each `day`."""
    return (
        filter_paid_purchases(purchases, "id", "date")
        .groupBy(to_calendar_date("date").alias("day"))
        .agg(*_sketch_aggregates())
    )


def buyer_rollup(
    sketches: DataFrame, grains: Sequence[str] = ("day", "week", "month", "year")
) -> DataFrame:
    """Roll up `daily_buyer_sketches` to purchases and estimated distinct buyers per period."""
    periods = {grain: {"period_start": truncate_date(grain, "day")} for grain in grains}
    return (
        stack(sketches, "grain", periods, keep=["count_pay", "buyers"])
        .groupBy("grain", "period_start")
        .agg(
            F.sum("count_pay").alias("count_pay"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_estimate"),
        )
    )


def approx_amount_quantiles(
    purchases: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate amount percentiles per item, with a rank error of at most n / accuracy."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        purchases.dropna(subset=["item_code", "amount"])
        .groupBy("item_code")
        .agg(
            count("*").alias("count_known"),
            percentile_approx(col("amount").cast("double"), fractions, accuracy).alias(
                "all"
            ),
        )
        .select(
            "item_code",
            "count_known",
            posexplode("all").alias("index", "amount_estimate"),
        )
        .select(
            "item_code",
            get(lit(list(percentiles)), "index").cast("bigint").alias("pct"),
            "count_known",
            "amount_estimate",
        )
    )


def approx_heavy_buyers(purchases: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the accounts with more than `min_share` of all paid purchases.

    A frequent-items sketch finds candidates with no false negatives. A second pass counts only
    those candidates individually, so the other buyer ids are never shuffled.
    """
    buyers = filter_paid_purchases(purchases, "id").select("id")
    candidate_ids = buyers.freqItems(["id"], support=min_share / 2).first()[0]
    is_candidate = expr(f"id IN ({', '.join(map(str, candidate_ids)) or 'NULL'})")
    return (
        buyers.groupBy(when(is_candidate, col("id")).alias("id"))
        .agg(count("*").alias("count_estimate"))
        .withColumn("count_all", window_total("count_estimate"))
        .filter(
            col("id").isNotNull() & (ratio("count_estimate", "count_all") > min_share)
        )
    )


def _sketch_aggregates() -> list[Column]:
    return [
        count("*").alias("count_pay"),
        hll_sketch_agg("id", _SKETCH_BITS).alias("buyers"),
    ]
