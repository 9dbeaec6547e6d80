"""Test how jobs scale with input size, using task metrics from the Spark event log."""

import json
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, exp, lit, pmod, xxhash64

from tallyhouse.catalog import queries
from tallyhouse.models.learning import fit
from tallyhouse.operators.neighbours import nearest_neighbours
from tallyhouse.operators.sizing import sized_for
from tallyhouse.session import BROADCAST_BYTES, HOT_GROUP_ROWS, TASK_VALUES, settings
from tests.support import (
    add_file,
    assert_matches_definition,
    source_table,
    write_tables,
)

START = datetime(2022, 1, 1)
SMALL_TASK_CONF = {TASK_VALUES: "5000"}


@contextmanager
def counted(spark, folder):
    """Collect task input and shuffle metrics for a block, with auto-broadcast joins disabled."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = Counter()
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    log_name = uuid.uuid4().hex
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), log_dir_uri, log_conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / log_name).read_text().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["shuffled_bytes"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            shuffle_read = task_metrics["Shuffle Read Metrics"]["Total Records Read"]
            shuffle_written = task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["received"] += shuffle_read
            metrics["most_in_a_task"] = max(
                metrics["most_in_a_task"], shuffle_read, shuffle_written
            )
            metrics["most_bytes"] = max(
                metrics["most_bytes"], task_metrics["Input Metrics"]["Bytes Read"]
            )


def purchases(buyer_ids):
    """Generate hourly purchases, each from a distinct buyer."""
    return [(n, 1, 5, START + timedelta(hours=n), START) for n in buyer_ids]


@pytest.mark.parametrize(
    "name, reads_stay_flat",
    [
        ("stream_purchase_dedup", True),
        ("stream_purchase_sessions", True),
        ("stream_item_leaderboard", True),
        ("stream_regular_buyers", True),
        ("stream_locality_stock", True),
        ("stream_segment_spend", False),
    ],
)
def test_micro_batch_cost_stays_flat_with_10x_history(
    spark, tmp_path, name, reads_stay_flat
):
    costs = []
    for size in (3_000, 30_000):
        source = tmp_path / f"in{size}"
        output = tmp_path / f"out{size}"
        history = {
            "purchases": purchases(range(size)),
            "players": [(n, 1, 1) for n in range(size)],
            "item_catalog": [(1, "axe")],
            "flats": [(n, n % 7) for n in range(size)],
            "advertisement": [(n, None, None, 100) for n in range(size)],
            "advert_changes": [(0, 0, None, 1)],
        }
        batch = {
            "purchases": purchases(range(1_000, 1_200)),
            "advert_changes": [(n, n, None, 1) for n in range(1_000, 1_200)],
        }
        for tables in (history, batch):
            for table, rows in tables.items():
                add_file(source, table, source_table(table, rows))
            with counted(spark, tmp_path) as metrics:
                queries()[name](spark, str(source), str(output))
        costs.append(metrics)
    small, large = costs
    assert 0 < large["shuffled"] <= 1.1 * small["shuffled"]
    assert large["read"] <= 1.5 * small["read"] or not reads_stay_flat


@pytest.mark.parametrize("name", ["purchase_gaps", "next_item_transitions"])
def test_history_queries_with_hot_key_use_two_scans_and_one_shuffle(
    spark, tmp_path, name
):
    size = 60_000
    rows = [
        (buyer if buyer % 3 else 0, *rest) for buyer, *rest in purchases(range(size))
    ]
    add_file(tmp_path / "in", "purchases", source_table("purchases", rows))
    with settings(spark, {HOT_GROUP_ROWS: "10000"}), counted(
        spark, tmp_path
    ) as metrics:
        queries()[name](spark, str(tmp_path / "in")).write.format("noop").mode(
            "append"
        ).save()
    assert metrics["read"] < 2.1 * size and metrics["shuffled"] < 1.1 * size


@pytest.mark.parametrize("name", ["purchase_cube_build", "source_table_profile"])
def test_shuffle_rows_per_task_stay_bounded_with_5x_buyers(spark, tmp_path, name):
    costs = []
    for size in (5_000, 25_000):
        tables = {
            "purchases": [
                (n, n % 3, 5, START + timedelta(seconds=n), START) for n in range(size)
            ],
            "players": [(n, n % 2, 1) for n in range(size)],
        }
        folder = write_tables(tmp_path / f"in{size}", tables, files=size // 1_000)
        with settings(spark, SMALL_TASK_CONF), counted(spark, tmp_path) as metrics:
            assert_matches_definition(queries()[name](spark, folder), name, folder)
        costs.append(metrics["most_in_a_task"])
    small, large = costs
    assert 0 < large < 1.5 * small


def test_fit_input_bytes_per_task_stay_bounded_with_5x_training_rows(spark, tmp_path):
    features = {
        name: pmod(xxhash64("id", lit(name)), lit(1000)) / 1000 for name in "abc"
    }
    label = col("c") < exp(-col("a") - 2 * col("b"))
    costs = []
    for size in (10_000, 50_000):
        train_df = spark.range(size, numPartitions=2).withColumns(features)
        with settings(spark, SMALL_TASK_CONF), counted(spark, tmp_path) as metrics:
            model = fit(train_df, ["a", "b"], label, "poisson")
        costs.append(metrics["most_bytes"])
    small, large = costs
    assert 0 < large < 1.2 * small
    reference_model = fit(train_df, ["a", "b"], label, "poisson")
    assert model.baseline == pytest.approx(reference_model.baseline, rel=1e-9)
    assert model.coefficients == pytest.approx(reference_model.coefficients, rel=1e-9)


def test_sized_for_restores_session_conf(spark):
    with settings(spark, SMALL_TASK_CONF):
        original_conf = spark.conf.getAll
        with sized_for(spark.range(100_000)):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
        assert spark.conf.getAll == original_conf


def test_nearest_neighbours_scales_near_linearly_with_distant_queries(spark, tmp_path):
    costs = []
    for size in (3_000, 30_000):
        is_query = col("id") % 5 == 0
        is_distant = col("id") % 50 == 0
        coords = {
            name: pmod(xxhash64("id", lit(name)), lit(10**6)) / 1e5 for name in "xyz"
        }
        coords["z"] += 60 * is_distant.cast("int")
        points = spark.range(size).withColumns({"city": lit(1), **coords})
        with counted(spark, tmp_path) as metrics:
            neighbours = nearest_neighbours(
                points.filter(is_query),
                points.filter(~is_query),
                "city",
                list("xyz"),
                5,
            )
            assert neighbours.count() == size
        costs.append(metrics)
    small, large = costs
    # Every candidate pair comes from a materialized (query, box) row for a box in search range.
    assert (
        large["shuffled"] < 15 * small["shuffled"]
        and large["read"] < 15 * small["read"]
    )


def test_skewed_market_listings_are_joined_once_without_reshuffle(spark, tmp_path):
    ids = range(4000)
    flats = [
        {"id": n, "city_id": max(n, 3900), "rooms": 1, "total_area": 40} for n in ids
    ]
    adverts = [(n, START.date() + timedelta(days=n % 3), None, 1000 + n) for n in ids]
    folder = write_tables(tmp_path / "in", {"flats": flats, "advertisement": adverts})
    # The aggregates for all 103 (market, day) pairs exceed this broadcast threshold.
    with settings(spark, {BROADCAST_BYTES: "500"}), counted(spark, tmp_path) as metrics:
        result = queries()["comparable_prices"](spark, folder)
        assert_matches_definition(result, "comparable_prices", folder)
    assert (
        metrics["received"] == metrics["shuffled"] < 1.1 * (len(flats) + len(adverts))
    )
