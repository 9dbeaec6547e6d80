"""Streaming jobs for purchase deduplication, regular buyer tracking and sessionization.

State for these jobs is unbounded, so it is kept in tables rather than Spark's state store. Each
micro-batch is pre-aggregated before the shuffle by buyer, and existing rows are filtered to the
batch's keys before being merged with it.
"""

from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    row_number,
    some,
    sort_array,
    when,
    window,
)

from tallyhouse.functions.arithmetic import as_double
from tallyhouse.functions.conditions import any_of
from tallyhouse.functions.dates import epoch_seconds
from tallyhouse.monetisation.purchases import (
    MIN_REGULAR_PURCHASES,
    filter_paid_purchases,
)
from tallyhouse.operators.joins import covering_ranges, join_null_safe
from tallyhouse.operators.summaries import mean_interval_days
from tallyhouse.sources.incremental import AppendTable, KeyedTable
from tallyhouse.sources.scratch import temporarily
from tallyhouse.streaming.jobs import StreamJob, foreach_batch_writer


def purchase_dedup(purchases: DataFrame, output: str) -> StreamJob:
    """Deduplicate purchases into `unique_purchases`, no matter how late a duplicate arrives.

    Duplicates share an event time, so a batch scans only the Parquet pages near its timestamps.
    """
    dedup_keys = ["id", "item_code", "amount", "purchased_at", "second"]
    table = AppendTable(
        purchases.sparkSession,
        f"{output}/unique_purchases",
        "id bigint, item_code bigint, amount decimal(18,2), purchased_at timestamp_ntz, "
        "loaded_at timestamp_ntz, second bigint",
        laid_out_by="second",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped = batch_df.groupBy(*dedup_keys).agg(
            F.min("loaded_at").alias("loaded_at")
        )
        with temporarily(deduped) as deduped:
            existing = table.read(before=batch_id, matching=deduped.select(dedup_keys))
            table.append(
                join_null_safe(deduped, existing, dedup_keys, "left_anti"), batch_id
            )

    events = purchases.withColumnRenamed("date", "purchased_at")
    events = events.withColumn("second", epoch_seconds("purchased_at"))
    return StreamJob(
        [foreach_batch_writer(table, events, process_batch)],
        lambda: table.read().drop("second"),
    )


def regular_buyers(
    purchases: DataFrame, output: str, min_purchases: int = MIN_REGULAR_PURCHASES
) -> StreamJob:
    """Track buyers with at least `min_purchases`, when they qualified and their purchase interval.

    State holds only each buyer's earliest `min_purchases` timestamps, which is enough to
    recompute the qualification time when late data arrives.
    """
    spark = purchases.sparkSession
    state_table = KeyedTable(
        spark,
        f"{output}/buyer_progress",
        "id bigint, count_amount bigint, last_at timestamp_ntz, earliest array<timestamp_ntz>",
        key=["id"],
        laid_out_by="id",
    )
    regulars_table = KeyedTable(
        spark,
        f"{output}/regular_buyers",
        "id bigint, count_amount bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
        "regular_since timestamp_ntz, avg_count_day double",
        key=["id"],
    )

    def merge_earliest(array_col: str) -> Column:
        return F.slice(sort_array(flatten(collect_list(array_col))), 1, min_purchases)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy("id").agg(
            count("*").alias("count_amount"), F.max("date").alias("last_at")
        )
        # Spark applies this window group limit in each task before the shuffle.
        row_num = row_number().over(Window.partitionBy("id").orderBy("date"))
        earliest_times = (
            batch_df.withColumn("place", row_num)
            .filter(col("place") <= min_purchases)
            .groupBy("id")
            .agg(collect_list("date").alias("earliest"))
        )
        updates = counts.join(earliest_times, "id")
        state_table.accumulate(
            updates,
            batch_id,
            count_amount=F.sum,
            last_at=F.max,
            earliest=merge_earliest,
        )
        qualified = (
            state_table.upserted_in(batch_id)
            .filter(col("count_amount") >= min_purchases)
            .withColumn("first_at", array_min("earliest"))
            .withColumn("regular_since", array_max("earliest"))
            .withColumn(
                "avg_count_day",
                mean_interval_days("first_at", "last_at", "count_amount"),
            )
        )
        regulars_table.upsert(qualified, batch_id)

    events = filter_paid_purchases(purchases, "id", "date").select("id", "date")
    return StreamJob(
        [foreach_batch_writer(regulars_table, events, process_batch)],
        regulars_table.read,
    )


def purchase_sessions(
    purchases: DataFrame, output: str, gap: timedelta = timedelta(minutes=30)
) -> StreamJob:
    """Sessionize each buyer's purchases, ending a session after inactivity longer than `gap`.

    A late row can extend an existing session or merge two; superseded rows are deleted. A batch
    scans only the Parquet pages with sessions within `gap` of its timestamps.
    """
    sessions_table = KeyedTable(
        purchases.sparkSession,
        f"{output}/purchase_sessions",
        "id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "count_buy bigint, sum_buy decimal(38,2), first_second bigint, last_second bigint",
        key=["id", "started_at"],
        laid_out_by="first_second",
    )
    epoch_cols = {
        "first_second": epoch_seconds("started_at"),
        "last_second": epoch_seconds("ended_at"),
    }
    margin = ceil(gap.total_seconds()) + 1

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A buyer's purchases in a tumbling window of length `gap` always share a session, so each
        # window reduces to one partial session. The time range then bounds the rows for a hot key.
        window_start = window("date", f"{gap.total_seconds()} seconds").start.alias(
            "slot"
        )
        incoming = batch_df.groupBy("id", window_start).agg(
            F.min("date").alias("started_at"),
            F.max("date").alias("ended_at"),
            count("*").alias("count_buy"),
            F.sum("amount").alias("sum_buy"),
            lit(True).alias("is_new"),
        )
        with temporarily(incoming.drop("slot").withColumns(epoch_cols)) as incoming:
            # A partial session ends within `gap` of its start, hence the doubled upper margin.
            range_filters = [
                (col("last_second") >= low - margin)
                & (col("first_second") <= high + 2 * margin)
                for low, high in covering_ranges(incoming, "first_second")
            ]
            existing = sessions_table.read(
                batch_id, matching=incoming.select("id"), where=any_of(range_filters)
            )
            partial_sessions = incoming.unionByName(
                existing.withColumn("is_new", lit(False))
            )
            merged = _merge_partial_sessions(partial_sessions, gap).withColumns(
                epoch_cols
            )
            sessions_table.upsert(merged, batch_id, delete_where=col("absorbed"))

    sales = filter_paid_purchases(purchases, "id", "date").select(
        "id", "date", "amount"
    )
    return StreamJob(
        [foreach_batch_writer(sessions_table, sales, process_batch)],
        lambda: sessions_table.read()
        .drop(*epoch_cols)
        .withColumn("sum_buy", as_double("sum_buy")),
    )


def _merge_partial_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Return new and updated sessions, plus superseded ones flagged `absorbed` for deletion."""
    buyer_window = Window.partitionBy("id").orderBy("started_at", "is_new")
    max_prev_end = F.max("ended_at").over(
        buyer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = max_prev_end.isNull() | (col("started_at") > max_prev_end + gap)
    session_start = F.max(when(col("opens"), col("started_at"))).over(buyer_window)
    # An existing session merged into an earlier one also needs a tombstone for its old key.
    needs_tombstone = ~col("is_new") & ~col("opens")
    keys = when(needs_tombstone, array("start", "started_at")).otherwise(array("start"))
    agg_cols = ["ended_at", "count_buy", "sum_buy"]
    return (
        partial_sessions.withColumn("opens", is_session_start)
        .withColumn("start", session_start)
        .withColumn("key", explode(keys))
        .groupBy("id", "start", "key")
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("count_buy").alias("count_buy"),
            F.sum("sum_buy").alias("sum_buy"),
            some("is_new").alias("changed"),
        )
        .withColumn("absorbed", col("key") != col("start"))
        .filter(col("changed") | col("absorbed"))
        .select("id", col("key").alias("started_at"), *agg_cols, "absorbed")
    )
