"""Streaming sales metrics computed from purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    when,
    window,
)

from tallyhouse.functions.arithmetic import as_double, rounded_ratio
from tallyhouse.functions.dates import to_calendar_date, truncate_date
from tallyhouse.monetisation.purchases import filter_paid_purchases
from tallyhouse.operators.joins import broadcast_if_small, filter_by_keys
from tallyhouse.sources.incremental import AppendTable, KeyedTable
from tallyhouse.sources.scratch import temporarily
from tallyhouse.streaming.jobs import (
    StreamJob,
    checkpointed_writer,
    foreach_batch_writer,
    upsert_totals,
)


def daily_sales(
    purchases: DataFrame, output: str, allowed_delay: timedelta = timedelta(hours=72)
) -> StreamJob:
    """Maintain `daily_sales` per item and quarantine rows not loaded on time in `late_purchases`.

    Lateness compares each row's event time and load time, so it is independent of batch boundaries.
    """
    sales = filter_paid_purchases(purchases)
    event_time = col("date")
    is_on_time = (
        col("loaded_at")
        .between(event_time, event_time + allowed_delay)
        .eqNullSafe(True)
    )
    daily_totals = (
        sales.filter(is_on_time)
        .groupBy(to_calendar_date(event_time).alias("purchase_day"), "item_code")
        .agg(count("*").alias("count_pay"), F.sum("amount").alias("sum_amount"))
    )
    totals_job = upsert_totals(
        daily_totals, ["purchase_day", "item_code"], f"{output}/daily_sales"
    )
    late_path = f"{output}/late_purchases"
    late_writer = (
        checkpointed_writer(sales.filter(~is_on_time), late_path)
        .format("parquet")
        .option("path", late_path)
    )
    return StreamJob(
        [*totals_job.writers, late_writer],
        lambda: totals_job.result().withColumn("sum_amount", as_double("sum_amount")),
    )


def zero_purchase_watch(
    purchases: DataFrame,
    output: str,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> StreamJob:
    """Count total and zero-amount purchases per sliding window; report windows with any zeros."""
    window_counts = (
        purchases.dropna(subset=["amount", "date"])
        .groupBy(
            window("date", window_duration, slide_duration).start.alias("span_start")
        )
        .agg(
            count("*").alias("count_amount"),
            count_if(col("amount") == 0).alias("zero_amount"),
        )
    )
    totals_job = upsert_totals(
        window_counts, ["span_start"], f"{output}/zero_purchase_spans"
    )

    def read_alerts() -> DataFrame:
        share = rounded_ratio("zero_amount", "count_amount", places=5)
        flagged_windows = totals_job.result().filter(col("zero_amount") > 0)
        return flagged_windows.withColumn("share_zero_amount", share)

    return StreamJob(totals_job.writers, read_alerts)


def segment_spend(purchases: DataFrame, players: DataFrame, output: str) -> StreamJob:
    """Maintain weekly totals by race and payer flag, with unknown buyers in a separate segment.

    Each batch is pre-aggregated by buyer and week to avoid skew from hot accounts, and `players`
    is filtered to the batch's buyers before the join.
    """
    spend_table = KeyedTable(
        purchases.sparkSession,
        f"{output}/segment_spend",
        "week_start date, known_player boolean, race_id bigint, payer int, "
        "count_buy bigint, sum_buy decimal(38,2), max_amount decimal(18,2)",
        key=["week_start", "known_player", "race_id", "payer"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buyer_totals = batch_df.groupBy("id", "week_start").agg(
            count("*").alias("count_buy"),
            F.sum("amount").alias("sum_buy"),
            F.max("amount").alias("max_amount"),
        )
        with temporarily(buyer_totals) as buyer_totals:
            known_players = filter_by_keys(
                players, buyer_totals.select("id"), along="id"
            )
            known_players = known_players.withColumn("known_player", lit(True))
            enriched = buyer_totals.join(known_players, "id", "left").fillna(
                {"known_player": False}
            )
            spend_table.accumulate(
                enriched, batch_id, count_buy=F.sum, sum_buy=F.sum, max_amount=F.max
            )

    sales = filter_paid_purchases(purchases, "date").select(
        "id", "amount", truncate_date("week", "date").alias("week_start")
    )
    return StreamJob(
        [foreach_batch_writer(spend_table, sales, process_batch)],
        lambda: spend_table.read().withColumn("sum_buy", as_double("sum_buy")),
    )


def item_leaderboard(
    purchases: DataFrame, item_catalog: DataFrame, output: str, top: int = 10
) -> StreamJob:
    """Maintain each month's `top` catalog items by exact distinct buyer count, then sales count."""
    spark = purchases.sparkSession
    item_keys = ["month_start", "item_code"]
    item_sales_schema = "month_start date, item_code bigint, count_pay bigint"
    # A buyer's id is stored when first seen for an item and month; later sales have a null id.
    buyers_table = AppendTable(
        spark, f"{output}/item_buyers", f"{item_sales_schema}, id bigint", "month_start"
    )
    totals_table = KeyedTable(
        spark,
        f"{output}/item_totals",
        f"{item_sales_schema}, buyers bigint",
        item_keys,
        "month_start",
    )
    leaderboard_table = KeyedTable(
        spark,
        f"{output}/item_leaderboard",
        "month_start date, item_rank bigint, item_code bigint, game_items string, "
        "buyers bigint, count_pay bigint",
        key=["month_start", "item_rank"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy(*item_keys, "id").agg(count("*").alias("count_pay"))
        counts = counts.join(broadcast_if_small(item_catalog), "item_code", "left_semi")
        with temporarily(counts) as counts:
            existing = buyers_table.read(
                before=batch_id, matching=counts.select(*item_keys, "id")
            )
            existing = existing.select(*item_keys, "id", lit(True).alias("old"))
            flagged = counts.join(existing, [*item_keys, "id"], "left")
            buyers_table.append(
                flagged.withColumn("id", when(col("old").isNull(), col("id"))), batch_id
            )

        is_new_buyer = col("id").isNotNull().cast("int")
        increments = buyers_table.appended_in(batch_id).withColumn(
            "buyers", is_new_buyer
        )
        totals_table.accumulate(increments, batch_id, buyers=F.sum, count_pay=F.sum)

        updated_months = totals_table.upserted_in(batch_id).select("month_start")
        rank_window = Window.partitionBy("month_start").orderBy(
            desc("buyers"), desc("count_pay"), "item_code"
        )
        ranked = totals_table.read(matching=updated_months).withColumn(
            "item_rank", row_number().over(rank_window)
        )
        leaderboard_table.upsert(
            ranked.filter(col("item_rank") <= top).join(item_catalog, "item_code"),
            batch_id,
        )

    sales = filter_paid_purchases(purchases, "id", "item_code", "date").select(
        "id", "item_code", truncate_date("month", "date").alias("month_start")
    )
    return StreamJob(
        [foreach_batch_writer(leaderboard_table, sales, process_batch)],
        leaderboard_table.read,
    )
