"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import random
from datetime import datetime
from shutil import copytree, ignore_patterns

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.catalog import queries
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.tables import read_table, stream_table
from tallyhouse.streaming import buyers, sales
from tests.support import DEFINITIONS, add_file, assert_same_rows, source_table, sql

STREAMS = queries("streaming")


def add_purchases_file(source_dir, rows):
    add_file(source_dir, "purchases", source_table("purchases", rows))


def timestamp_at(hour, minute):
    return datetime(2022, 3, 13, hour, minute)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_out_of_order_rows_and_replay(
    spark, awkward_folder, tmp_path, stop_at_write, frequent_merges, name
):
    source_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    streamed_table = (
        "advert_changes" if name == "stream_locality_stock" else "purchases"
    )
    for table in SCHEMAS.keys() - {streamed_table}:
        add_file(source_dir, table, sql(awkward_folder, f"FROM {table}"))
    rows = sql(awkward_folder, f"FROM {streamed_table} ORDER BY ALL")
    shuffled_indices = random.Random(7).sample(range(len(rows)), len(rows))

    def run_and_assert_matches_batch():
        # With out-of-order arrival, deduplication may keep the loaded_at of any duplicate.
        result_df = STREAMS[name](spark, str(source_dir), str(output_dir)).drop(
            "loaded_at"
        )
        assert_same_rows(
            result_df, sql(source_dir, DEFINITIONS[name]).select(result_df.columns)
        )

    add_file(source_dir, streamed_table, rows.take(shuffled_indices[0::3]))
    run_and_assert_matches_batch()

    add_file(source_dir, streamed_table, rows.take(shuffled_indices[1::3]))
    stop_at_write(1, stored=True)
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_and_assert_matches_batch()

    add_file(source_dir, streamed_table, rows.take(shuffled_indices[2::3]))
    run_and_assert_matches_batch()


def test_unwritten_batch_is_reprocessed_on_restart(spark, tmp_path, stop_at_write):
    add_purchases_file(tmp_path, [(1, 1, 0, timestamp_at(5, 0), timestamp_at(6, 0))])
    stop_at_write(1, stored=False)
    job = sales.zero_purchase_watch(
        stream_table(spark, str(tmp_path), "purchases"), str(tmp_path)
    )
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up()
    assert job.result().count() == 0
    assert_same_rows(job.catch_up().select("count_amount", "zero_amount"), [(1, 1)] * 4)


def test_late_rows_are_quarantined_unchanged(spark, awkward_folder, tmp_path):
    for _ in range(2):
        STREAMS["stream_daily_sales"](spark, awkward_folder, str(tmp_path))
    late_sql = """FROM purchases WHERE amount > 0
              AND (loaded_at BETWEEN date AND date + INTERVAL 72 HOUR) IS NOT true"""
    quarantined_df = spark.read.parquet(str(tmp_path / "late_purchases"))
    assert_same_rows(quarantined_df, sql(awkward_folder, late_sql))


def test_backlog_is_split_into_micro_batches_and_deduplicated(spark, tmp_path):
    rows = [
        (1, 1, 5, timestamp_at(2, 30), timestamp_at(3, 0)),
        (None, None, None, None, timestamp_at(3, 0)),
    ]
    add_purchases_file(tmp_path, rows * 2)
    add_purchases_file(tmp_path, rows)
    stream_df = stream_table(spark, str(tmp_path), "purchases", max_batch_bytes=1)
    deduplicated_df = buyers.purchase_dedup(stream_df, str(tmp_path)).catch_up()
    assert_same_rows(deduplicated_df, source_table("purchases", rows))
    assert len(list(tmp_path.glob("unique_purchases/batch=*"))) == 2
    assert spark.read.parquet(str(tmp_path / "unique_purchases")).count() == 2


def test_existing_table_without_checkpoint_raises(spark, awkward_folder, tmp_path):
    STREAMS["stream_purchase_dedup"](spark, awkward_folder, str(tmp_path / "whole"))
    copytree(
        tmp_path / "whole", tmp_path / "copy", ignore=ignore_patterns("_checkpoint")
    )
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        STREAMS["stream_purchase_dedup"](spark, awkward_folder, str(tmp_path / "copy"))


def test_late_row_merges_two_sessions(spark, tmp_path):
    def run_sessions_stream():
        return STREAMS["stream_purchase_sessions"](
            spark, str(tmp_path), str(tmp_path / "out")
        )

    add_purchases_file(
        tmp_path,
        [
            (1, 1, 1, ts)
            for ts in (timestamp_at(1, 45), timestamp_at(2, 45), timestamp_at(3, 16))
        ],
    )
    assert run_sessions_stream().count() == 3
    add_purchases_file(
        tmp_path, [(1, 1, 1, ts) for ts in (timestamp_at(1, 15), timestamp_at(2, 15))]
    )
    assert_same_rows(
        run_sessions_stream(),
        [
            (1, timestamp_at(1, 15), timestamp_at(2, 45), 4, 4.0),
            (1, timestamp_at(3, 16), timestamp_at(3, 16), 1, 1.0),
        ],
    )


def test_running_leaderboard_drops_outranked_item(spark, tmp_path):
    add_file(
        tmp_path, "item_catalog", source_table("item_catalog", [(1, "axe"), (2, "bow")])
    )
    add_purchases_file(tmp_path, [(7, 1, 1, timestamp_at(1, 0))])
    purchases_df = stream_table(spark, str(tmp_path), "purchases")
    catalog_df = read_table(spark, str(tmp_path), "item_catalog")
    job = sales.item_leaderboard(purchases_df, catalog_df, str(tmp_path / "out"), top=1)
    (query,) = job.start(processingTime="0 seconds")
    try:
        query.processAllAvailable()
        assert_same_rows(job.result().select("game_items", "buyers"), [("axe", 1)])
        add_purchases_file(
            tmp_path,
            [(7, 1, 1, timestamp_at(2, 0))] * 5
            + [(7, 2, 1, timestamp_at(2, 0)), (8, 2, 1, timestamp_at(2, 0))],
        )
        query.processAllAvailable()
        assert_same_rows(job.result().select("game_items", "buyers"), [("bow", 2)])
    finally:
        query.stop()
