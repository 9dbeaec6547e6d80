"""Test the standard reports on synthetic tables small enough to verify by hand."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from tallyhouse.__main__ import main
from tallyhouse.catalog import queries
from tallyhouse.functions.conditions import Range
from tallyhouse.housing import reports as housing
from tallyhouse.housing.listings import Market, listing_facts
from tallyhouse.monetisation import reports as game
from tallyhouse.monetisation.purchases import buyer_totals, filter_paid_purchases
from tallyhouse.plans.report_runs import HOUSING_TABLES
from tallyhouse.sources.tables import read_tables
from tests.support import assert_same_rows, collect_rows, write_tables

# city, type, area, rooms, balcony, ceiling, apartment, open plan; posted, days, price
LISTINGS = [
    (0, 0, 40, 1, 0, 2.75, 1, 0, "2016-01-10", 30, 4000),
    (0, 0, 60, 2, None, None, 0, 1, "2016-01-20", 10, 12000),
    (1, 0, 50, None, 1, 2.75, 0, 0, "2018-12-31", 91, 5000),
    (1, 1, 30, 1, 0, 2.75, 1, 1, "2016-03-01", 90, 1500),
    (1, 0, 40, 1, 0, 2.75, 0, 0, "2016-01-05", None, 6000),
    (None, 0, 50, 2, 0, 2.75, 0, 0, "2014-12-31", 0, 2500),
    (0, 0, 200, 9, 5, 4.0, 0, 0, "2016-05-01", 5, 90000),
    (0, 0, 45, 1, 0, 2.0, 0, 0, "2016-05-01", 5, 4500),
    (0, 0, None, 1, 0, 2.75, 0, 0, "2016-05-01", 5, 4500),
]
TABLES = {
    "race": [(1, "A"), (2, "B"), (3, "C")],
    "players": [(1, 1, 1), (2, 1, 0), (3, 1, 0), (4, 2, 0), (5, 2, 1), (6, 9, 0)],
    "item_catalog": [(10, "sword"), (20, "shield"), (30, "cape")],
    "purchases": [
        (1, 10, 10, "2024-01-01"),
        (1, 10, 20, "2024-01-01"),
        (1, 20, 0.5, "2024-01-05"),
        (2, 10, 4, "2024-01-02"),
        (2, 20, 6, "2024-01-04"),
        (4, 10, 1, "2024-01-01"),
        (4, 99, 8.5, "2024-01-11"),
        (5, 30, 0, "2024-01-03"),
        (3, 10, None, "2024-01-03"),
    ],
    "city": [(0, "Столица"), (1, "Suburb")],
    "settlement_type": [(0, "borough"), (1, "village")],
    "flats": [
        (flat_id, *row[:6], 5, 1, *row[6:8])
        for flat_id, row in enumerate(LISTINGS, start=1)
    ],
    "advertisement": [
        (flat_id, *row[8:]) for flat_id, row in enumerate(LISTINGS, start=1)
    ],
}
MARKET = Market(metro_city="Столица", town_type="borough", min_listings=1)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), TABLES)


@pytest.fixture(scope="module")
def facts(spark, folder):
    return listing_facts(*read_tables(spark, folder, *HOUSING_TABLES), MARKET)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("payer_share", [(6, 2, 1 / 3)]),
        ("purchase_amount_stats", [(9, 50.0, 20.0, 0.0, 6.25, 5.0, 6.69)]),
        ("zero_purchase_share", [(1, 0.125)]),
        ("payer_activity", [("paying", 1, 3.0, 30.5), ("non_paying", 2, 2.0, 9.75)]),
        ("segment_activity", [("A", 3, 2, 0.67, 0.5, 2.5, 20.25, 8.1)]),
        ("micro_purchase_share", [(7, 2, 2 / 7, 0.03)]),
        ("demand_concentration", [(1, 10, 4, 4 / 7, 4 / 7), (2, 20, 2, 2 / 7, 6 / 7)]),
        ("unsold_items", [(30, "cape")]),
        ("percentile_bounds", [(200.0, 9.0, 5.0, 4.0, 2.0)]),
    ],
)
def test_query_returns_expected_rows(spark, folder, name, expected):
    assert_same_rows(queries()[name](spark, folder), expected)


def test_ranked_game_reports_sort_descending(spark, folder):
    segments_df = queries()["payer_share_by_segment"](spark, folder)
    assert collect_rows(segments_df) == [("A", 3, 1, 0.33), ("B", 2, 1, 0.5)]
    assert collect_rows(queries()["item_popularity"](spark, folder)) == [
        ("sword", 4, 4 / 7, 1.0),
        ("shield", 2, 2 / 7, 2 / 3),
        ("cape", 0, None, None),
    ]


def test_purchase_frequency_breaks_ties_by_id(spark, folder):
    players, purchases = read_tables(spark, folder, "players", "purchases")
    assert_same_rows(
        game.purchase_frequency(
            players, buyer_totals(filter_paid_purchases(purchases)), min_purchases=2
        ),
        [
            ("high", 1, 1, 1.0, 3.0, 2.0),
            ("moderate", 1, 0, 0.0, 2.0, 2.0),
            ("low", 1, 0, 0.0, 2.0, 10.0),
        ],
    )


@pytest.mark.parametrize(
    "amounts, mean_median_deviation",
    [
        ([0.01, 0.02], (0.02, 0.02, 0.01)),
        ([-0.01, -0.02], (-0.02, -0.02, 0.01)),
        ([1.1, 1.1, 1.1, 1.11], (1.1, 1.1, 0.01)),
        (
            ["9000000000000.01", "9000000000000.02"],
            (9000000000000.02, 9000000000000.02, 0.01),
        ),
        ([7, None], (7.0, 7.0, None)),
        ([None], (None, None, None)),
    ],
)
def test_amount_stats_round_half_cents_away_from_zero(
    spark, tmp_path, amounts, mean_median_deviation
):
    folder = write_tables(
        tmp_path, {"purchases": [{"amount": amount} for amount in amounts]}
    )
    (row,) = collect_rows(queries()["purchase_amount_stats"](spark, folder))
    assert row[0] == len(amounts) and row[-3:] == mean_median_deviation


def test_duration_profile_sorts_by_ascending_duration(facts):
    assert collect_rows(housing.listing_duration_profile(facts, MARKET)) == [
        ("up_to_1m", "metro", 2, 0.5, 150, 50, 1, 1.5, 0, 5, None, None, 1, 1),
        ("3_to_6m", "province", 1, 0.25, 100, 50, None, None, 1, 5, None, None, 0, 0),
        (None, "province", 1, 0.25, 50, 50, None, 2, 0, 5, None, None, 0, 0),
    ]


def test_market_overrides_percentiles_periods_and_labels(spark, folder):
    # The area limit falls from 200 to 60, and the room limit from 9 to 2.
    market = replace(
        MARKET,
        upper_percentile=0.86,
        sales_periods=(Range("quick", 0, 30), Range("slow", 30)),
        metro_label="inner",
        province_label="outer",
    )
    flats, *other_tables = read_tables(spark, folder, *HOUSING_TABLES)
    flats = flats.withColumn("ceiling_height", lit(None).cast("double"))
    profile_df = housing.listing_duration_profile(
        listing_facts(flats, *other_tables, market), market
    )
    assert [row[:3] for row in collect_rows(profile_df)] == [("quick", "inner", 2)]


def test_seasonality_keeps_unmatched_months(facts):
    nulls = (None,) * 7
    assert collect_rows(housing.listing_seasonality(facts, MARKET)) == [
        ("sellers", 1, 3, 0.75, 150, 47, 1, "buyers", 1, 1, 0.33, 200, 60, 1),
        (*nulls, "buyers", 2, 1, 0.33, 100, 40, 2),
        (*nulls, "buyers", 4, 1, 0.33, 100, 50, 3),
        ("sellers", 12, 1, 0.25, 100, 50, 2, *nulls),
    ]


def test_legacy_seasonality_reuses_postings_for_buyers(facts):
    assert collect_rows(housing.listing_seasonality_as_written(facts, MARKET)) == [
        ("sellers", 1, 3, 0.75, 150, 47, 1, "buyers", 1, 3, 1.0, 150, 47, 1),
        ("sellers", 12, 1, 0.25, 100, 50, 2, "buyers", 12, 1, 0.33, 100, 50, 2),
    ]


def test_cli_accepts_market_options(spark, folder, tmp_path):
    options = "--metro-city Столица --town-type borough --min-listings 1 --last-day 2016-12-31"
    main(
        [
            "run",
            "housing_report_run",
            "--input",
            folder,
            f"--output={tmp_path}",
            *options.split(),
        ]
    )
    seasonality_df = spark.read.parquet(str(tmp_path / "listing_seasonality"))
    localities_df = spark.read.parquet(str(tmp_path / "locality_market"))
    assert_same_rows(seasonality_df.select("posted_count_advert"), [(3,), (None,)])
    assert collect_rows(localities_df.select("city")) == [("Suburb",)]


def test_mean_duration_between_periods_defaults_to_on_sale(facts):
    assert collect_rows(housing.locality_market(facts, MARKET)) == [
        ("Suburb", 3, 2, 0.67, 100, 40, 1, 1, 90.5, "on_sale")
    ]
