"""Time-based purchase analyses: gaps, monthly activity, cohorts and rolling active buyers.

Except for `purchase_gaps`, every job pre-aggregates purchases by buyer and day or month. This
limits skew, as rows per buyer then depend on the number of periods rather than purchase volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    first,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.aggregates import sum_or_zero
from tallyhouse.functions.arithmetic import as_double, ratio
from tallyhouse.functions.dates import days_between, month_index, truncate_date
from tallyhouse.monetisation.purchases import filter_paid_purchases
from tallyhouse.operators import summaries
from tallyhouse.operators.ordering import with_sequence_columns
from tallyhouse.sources.scratch import materialize

MOVEMENTS = ("new", "returned", "grew", "shrank", "steady", "lapsed")


def purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Number each buyer's paid purchases and compute the days since the previous one."""
    dated_purchases = filter_paid_purchases(purchases, "id", "date").select(
        "id", "date", "item_code", "amount", col("item_code").isNull().alias("no_item")
    )
    return with_sequence_columns(
        dated_purchases, by=["id"], order=["date", "no_item", "item_code", "amount"]
    ).select(
        "id",
        col("position").alias("purchase_no"),
        col("date").alias("purchased_at"),
        "item_code",
        "amount",
        days_between("previous.date", "date").alias("count_day"),
    )


def monthly_item_reach(purchases: DataFrame) -> DataFrame:
    """Return the share of each month's buyers who bought each item."""
    dated_purchases = filter_paid_purchases(purchases, "id", "date").withColumn(
        "month_start", truncate_date("month", "date")
    )
    return summaries.distinct_reach(
        dated_purchases, "item_code", "id", within=["month_start"]
    ).select(
        "month_start",
        "item_code",
        col("entities").alias("item_buyers"),
        col("all_entities").alias("month_buyers"),
        "reach",
    )


def monthly_buyer_averages(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Return average purchases and spend per active registered buyer, by month and payer flag."""
    active_buyers = _aggregate_buyer_periods(purchases, "month").join(players, "id")
    averages = summaries.per_entity_averages(
        active_buyers, ["month", "payer"], "count_buy", "sum_buy"
    )
    return averages.select(
        col("month").alias("month_start"),
        "payer",
        col("entities").alias("count_users"),
        col("events").alias("count_buy"),
        col("value").cast("double").alias("sum_buy"),
        col("events_per_entity").alias("avg_count_per_user"),
        col("value_per_entity").alias("avg_sum_per_user"),
        col("value_per_event").alias("avg_amount"),
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention and spend for cohorts defined by month of first purchase."""
    activity = (
        _aggregate_buyer_periods(purchases, "month")
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("id")))
        .withColumn("months_since", month_index("month") - month_index("cohort_month"))
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_buyers"), F.sum("sum_buy").alias("spend"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_buyers").over(cohort_window)
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_buyers",
        ratio("active_buyers", cohort_size).alias("retention"),
        col("spend").cast("double").alias("sum_buy"),
        ratio(F.sum("spend").over(cohort_window), cohort_size).alias(
            "cumulative_spend_per_buyer"
        ),
    )


def monthly_spend_bridge(purchases: DataFrame) -> DataFrame:
    """Break down the change in spend by `MOVEMENTS` category for every month in the date range.

    Each buyer is classified against the previous calendar month as `new`, `returned` (after a
    gap), `lapsed`, `grew`, `shrank` or `steady`. A month's `spend_change` values sum to its
    month-over-month change in total spend.
    """
    buyer_window = Window.partitionBy("id").orderBy("month")
    month = col("month")
    spend = col("sum_buy")
    prev_active_month = lag(month).over(buyer_window)
    next_month = add_months(month, 1)
    prev_month_spend = when(
        prev_active_month == add_months(month, -1), lag(spend).over(buyer_window)
    )
    movement = (
        when(prev_active_month.isNull(), "new")
        .when(prev_month_spend.isNull(), "returned")
        .when(spend > prev_month_spend, "grew")
        .when(spend < prev_month_spend, "shrank")
        .otherwise("steady")
    )
    movement_totals = materialize(
        _aggregate_buyer_periods(purchases, "month")
        .withColumns(
            {
                "movement": movement,
                "change": spend - coalesce(prev_month_spend, lit(0)),
                "lapses": ~lead(month).over(buyer_window).eqNullSafe(next_month),
            }
        )
        .groupBy(month, "movement", "lapses")
        .agg(
            count("*").alias("buyers"),
            *(F.sum(c).alias(c) for c in ("sum_buy", "change")),
        )
    )
    lapsed_totals = movement_totals.filter("lapses").select(
        next_month, lit("lapsed"), "buyers", lit(0), -spend
    )
    months = sequence(F.min(month), F.max(month), expr("INTERVAL 1 MONTH"))
    return (
        movement_totals.select(explode(months).alias("month"))
        .withColumn("movement", explode(lit(list(MOVEMENTS))))
        .join(
            movement_totals.drop("lapses").union(lapsed_totals),
            ["month", "movement"],
            "left",
        )
        .groupBy(month.alias("month_start"), "movement")
        .agg(
            sum_or_zero("buyers").alias("buyers"),
            sum_or_zero(spend).cast("double").alias("sum_buy"),
            sum_or_zero("change").cast("double").alias("spend_change"),
        )
    )


def rolling_active_buyers(
    purchases: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return daily new buyers, spend and exact distinct buyers over the trailing `window_days`.

    Each buyer is attributed to their most recent purchase day. Tracking the days until their
    next purchase avoids a separate distinct count for every window.
    """
    buyer_window = Window.partitionBy("id").orderBy("day")
    # `least` ignores the null that `lead` returns on a buyer's final purchase day.
    capped_gap_days = least(
        datediff(lead("day").over(buyer_window), "day"), lit(max(window_days))
    )
    activity = (
        _aggregate_buyer_periods(purchases, "day")
        .withColumns(
            {
                "stays_last": capped_gap_days,
                "is_new": lag("day").over(buyer_window).isNull(),
            }
        )
        .groupBy("day", "stays_last")
        .agg(
            count("*").alias("buyers"),
            count_if("is_new").alias("new"),
            F.sum("sum_buy").alias("spend"),
        )
    )
    age = col("age")
    metrics = {
        **{f"buyers_{days}d": when(age < days, col("buyers")) for days in window_days},
        "new_buyers": when(age == 0, col("new")),
        "sum_buy": when(age == 0, col("spend")),
    }
    daily_metrics = (
        activity.withColumn("age", explode(sequence(lit(0), col("stays_last") - 1)))
        .groupBy(date_add("day", age).alias("covered_day"))
        .agg(*(sum_or_zero(value).alias(name) for name, value in metrics.items()))
    )
    return _fill_missing_dates(daily_metrics, list(metrics)).withColumn(
        "sum_buy", as_double("sum_buy")
    )


def _fill_missing_dates(
    daily_metrics: DataFrame, metric_cols: Sequence[str]
) -> DataFrame:
    """Zero-fill missing dates and drop dates after the last day with spend."""
    day = col("covered_day")
    date_window = Window.orderBy(day)
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fill_end = coalesce(date_sub(lead(day).over(date_window), 1), day)
    last_day = F.max(when(col("sum_buy") > 0, day)).over(unbounded_window)
    is_original_row = col("purchase_day") == day
    return (
        daily_metrics.withColumns({"until": fill_end, "last_day": last_day})
        .filter(day <= col("last_day"))
        .withColumn("purchase_day", explode(sequence(day, "until")))
        .select(
            "purchase_day",
            *(
                when(is_original_row, col(name)).otherwise(0).alias(name)
                for name in metric_cols
            ),
        )
    )


def _aggregate_buyer_periods(purchases: DataFrame, period: str) -> DataFrame:
    return (
        filter_paid_purchases(purchases, "id", "date")
        .groupBy("id", truncate_date(period, "date").alias(period))
        .agg(count("*").alias("count_buy"), F.sum("amount").alias("sum_buy"))
    )
