"""Test the physical plan properties needed at scale: pushdown, pruning, joins and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from tallyhouse.catalog import queries
from tallyhouse.housing.listings import listing_facts
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ordering import with_sequence_columns, with_row_number
from tallyhouse.session import BROADCAST_BYTES, settings
from tallyhouse.sources.tables import read_table
from tests.support import assert_matches_definition, write_tables


def executed_plan(spark, df) -> str:
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    # Strip the initial plans that adaptive query execution prints alongside the final ones.
    return re.sub(
        r"^([ :]*)\+- == Initial Plan ==\n(\1 .*\n?)*", "", plan, flags=re.MULTILINE
    )


def find_file_scans(plan: str, table: str) -> list[str]:
    return re.findall(rf"FileScan.*/{table}\.parquet.*", plan)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("micro_purchase_share", {"amount"}),
        ("payer_activity", {"id", "amount"}),
        ("segment_activity", {"id", "amount"}),
        ("minimum_price_impact", {"id", "amount"}),
        ("demand_concentration", {"item_code", "amount"}),
        ("item_popularity", {"id", "item_code", "amount"}),
        ("distinct_reach", {"id", "item_code", "amount", "date"}),
        ("cohort_retention", {"id", "amount", "date"}),
        ("rolling_active_buyers", {"id", "amount", "date"}),
    ],
)
def test_purchases_are_scanned_once_with_pushdown_and_pruning(
    spark, sample_folder, name, columns
):
    plan = executed_plan(spark, queries()[name](spark, sample_folder))
    (scan,) = find_file_scans(plan, "purchases")
    assert "GreaterThan(amount,0" in scan
    assert set(re.findall(r"(\w+):", scan.split("ReadSchema: ")[1])) == columns
    assert not re.search("Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "name", ["listing_duration_profile", "listing_seasonality", "locality_market"]
)
def test_outlier_filters_are_pushed_down_to_flats_scan(spark, sample_folder, name):
    plan = executed_plan(spark, queries()[name](spark, sample_folder))
    (scan,) = find_file_scans(plan, "flats")
    assert "LessThan(total_area" in scan
    assert len(find_file_scans(plan, "advertisement")) == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize("lookup_rows, broadcast", [(100, True), (2_000_000, False)])
def test_lookup_is_broadcast_only_if_small(spark, as_if_large, lookup_rows, broadcast):
    with settings(spark, {BROADCAST_BYTES: str(8 << 20)}):
        joined_df = spark.range(10).join(
            broadcast_if_small(spark.range(lookup_rows)), "id"
        )
    assert ("BroadcastHashJoin" in executed_plan(spark, joined_df)) == broadcast


@pytest.mark.parametrize("limit", [0, 300, 8 << 20], ids=["none", "busiest", "all"])
def test_comparable_prices_are_independent_of_broadcast_threshold(
    spark, tmp_path, limit
):
    markets = [(1, 1)] * 30 + [
        (1, 2),
        (2, 1),
        (2, 1),
        (None, 1),
        (1, None),
        (None, None),
    ]
    flats = [(n, city, 1, 20 + n, rooms) for n, (city, rooms) in enumerate(markets)]
    days = ["2016-01-01", "2016-03-31", "2016-03-31", "2016-04-01", None]
    adverts = [(n, days[n % 5], None, 1000 * n) for n in range(43)]
    flats += [
        (None, 1, 1, 30, 1),
        (40, 1, 1, 0, 1),
        (41, 1, 1, None, 1),
        flats[1],
        flats[31],
    ]
    adverts += [
        (None, days[0], None, 500),
        (2, days[0], None, 700),
        (3, days[0]),
        adverts[1],
    ]
    folder = write_tables(tmp_path, {"flats": flats, "advertisement": adverts})
    with settings(spark, {BROADCAST_BYTES: str(limit)}):
        result = queries()["comparable_prices"](spark, folder)
    assert_matches_definition(result, "comparable_prices", folder)
    assert ("SortMergeJoin" in executed_plan(spark, result)) == (limit < 8 << 20)


def test_tables_bucketed_by_id_are_joined_without_a_shuffle(
    spark, awkward_folder, as_if_large, tmp_path
):
    for name in ("flats", "advertisement"):
        writer = read_table(spark, awkward_folder, name).write.bucketBy(4, "id")
        writer.saveAsTable(f"bucketed_{name}", path=str(tmp_path / name))
    facts_df = listing_facts(
        spark.table("bucketed_flats"), spark.table("bucketed_advertisement")
    )
    assert "Exchange" not in executed_plan(spark, facts_df)


@pytest.mark.parametrize(
    "number",
    [
        lambda df: with_row_number(df, order=["same", "id"], by=["key"]),
        lambda df: with_sequence_columns(df, by=["key"], order=["same"]),
    ],
)
def test_hot_key_is_split_across_partitions(spark, as_if_large, number):
    df = spark.range(20_000, numPartitions=40).withColumns(
        {"key": when(col("id") % 10 == 0, col("id")).otherwise(-1), "same": lit(1)}
    )
    result = number(df).select("position", spark_partition_id().alias("task")).toArrow()
    assert result.to_pandas().position.max() == 18_000
    assert result.to_pandas().task.value_counts().max() < 6_000


def test_many_hot_keys_are_split_across_partitions(spark, as_if_large):
    # All of these groups hash to the same partition unless they are split.
    keys_df = spark.range(10_000).where(pmod(F.hash("id"), lit(5)) == 0)
    df = keys_df.withColumn("turn", explode(sequence(lit(1), lit(15))))
    result = with_sequence_columns(df, ["id"], ["turn"]).withColumn(
        "task", spark_partition_id()
    )
    result = result.select("turn", "position", "task").toArrow().to_pandas()
    assert keys_df.count() > 1_900 and (result.turn == result.position).all()
    assert result.task.value_counts(normalize=True).max() < 0.3
