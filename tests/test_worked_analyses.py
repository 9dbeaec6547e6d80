"""Tests for additional analyses using synthetic tables and hand-computed expected rows."""

from datetime import date, datetime

import pytest

from tallyhouse.catalog import queries
from tests.support import assert_same_rows, write_tables

JAN, FEB, MAR, APR = (date(2016, month, 1) for month in (1, 2, 3, 4))
CITIES = [(1, "Velmarsk"), (2, "Brook")]
# This flat has no advertisement and sets every outlier threshold, so all others pass the filter.
OUTLIER = (-1, 1, 1, 9999, 99)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: queries()[name](spark, write_tables(tmp_path, tables))


def make_purchases(*rows):
    """Build purchase rows for a single item from (buyer, day, amount) tuples."""
    return [(buyer, 1, amount, day, day) for buyer, day, amount in rows]


def make_listing_tables(*rows):
    """Build listing tables from (city ID, posting date, days on market, price) tuples.

    Each listing is a one-room town flat of 10 square metres.
    """
    return {
        "flats": [
            (flat_id, city_id, 1, 10, 1) for flat_id, (city_id, *_) in enumerate(rows)
        ]
        + [OUTLIER],
        "advertisement": [
            (flat_id, *advert) for flat_id, (_, *advert) in enumerate(rows)
        ],
        "city": CITIES,
        "settlement_type": [(1, "town")],
    }


def test_cohort_retention(run):
    purchases = make_purchases(
        (1, JAN, 4), (1, JAN, 4), (2, "2016-01-31", 2), (1, MAR, 6), (3, FEB, 5)
    )
    assert_same_rows(
        run(
            "cohort_retention",
            purchases=purchases + make_purchases((3, JAN, 0), (None, JAN, 9)),
        ),
        [
            (JAN, 0, 2, 2, 1.0, 10.0, 5.0),
            (JAN, 2, 2, 1, 0.5, 6.0, 8.0),
            (FEB, 0, 1, 1, 1.0, 5.0, 5.0),
        ],
    )


def test_rolling_active_buyers_expire_after_window_ends(run):
    purchases = make_purchases(
        (1, JAN, 1), (1, JAN, 2), (2, "2016-01-07", 4), (2, "2016-01-31", 8)
    )
    daily_metrics = run("rolling_active_buyers", purchases=purchases).collect()
    daily_metrics = {day.day: tuple(metrics) for day, *metrics in daily_metrics}
    assert sorted(daily_metrics) == list(range(1, 32))
    assert [daily_metrics[day] for day in (1, 7, 8, 14, 30, 31)] == [
        (1, 1, 1, 1, 3.0),
        (1, 2, 2, 1, 4.0),
        (0, 1, 2, 0, 0.0),
        (0, 0, 2, 0, 0.0),
        (0, 0, 2, 0, 0.0),
        (1, 1, 1, 0, 8.0),
    ]


def test_monthly_spend_bridge(run):
    purchases = make_purchases(
        (1, JAN, 5), (1, FEB, 7), (2, JAN, 3), (2, FEB, 3), (3, JAN, 9), (3, FEB, 1)
    )
    bridge_df = run(
        "monthly_spend_bridge", purchases=purchases + make_purchases((1, APR, 2))
    )
    assert bridge_df.count() == 4 * 6
    assert_same_rows(
        bridge_df.filter("buyers > 0"),
        [
            (JAN, "new", 3, 17.0, 17.0),
            (FEB, "grew", 1, 7.0, 2.0),
            (FEB, "steady", 1, 3.0, 0.0),
            (FEB, "shrank", 1, 1.0, -8.0),
            (MAR, "lapsed", 3, 0.0, -11.0),
            (APR, "returned", 1, 2.0, 2.0),
        ],
    )


def test_mean_event_gap(run):
    purchases = make_purchases(
        (1, "2016-01-01 23:59:00", 1), (1, JAN, 1), (1, FEB, 1), (2, MAR, 1)
    )
    expected = [(1, 3, JAN, FEB, 15.5), (2, 1, MAR, MAR, None)]
    assert_same_rows(run("mean_event_gap", purchases=purchases), expected)


def test_race_item_preference_includes_rare_items_in_totals(run):
    purchase_counts = {
        (1, 7): 6,
        (1, 8): 4,
        (2, 7): 5,
        (2, 8): 5,
        (2, 9): 5,
        (2, 6): 5,
        (3, 7): 50,
    }
    preferences_df = run(
        "race_item_preference",
        purchases=[
            (buyer, item, 1)
            for (buyer, item), n in purchase_counts.items()
            for _ in range(n)
        ],
        players=[(1, 1), (2, 2), (3, 3)],
        race=[(1, "elf"), (2, "orc")],
    )
    assert_same_rows(
        preferences_df,
        [
            (1, 1, "elf", 7, 6, 18 / 11),
            (2, 1, "orc", 6, 5, 1.5),
            (2, 2, "orc", 9, 5, 1.5),
            (2, 3, "orc", 8, 5, 5 / 6),
            (2, 4, "orc", 7, 5, 15 / 22),
        ],
    )


def test_active_inventory_rounds_half_days_to_even(run):
    tables = make_listing_tables(
        (1, JAN, 30.5), (1, JAN, 59.5), (1, JAN, None), (1, JAN, -1), (2, APR, 400)
    )
    assert_same_rows(
        run("active_inventory", **tables),
        [
            (1, JAN, 3, 1, 2, 2.0),
            (1, FEB, 0, 0, 2, None),
            (1, MAR, 0, 1, 1, 1.0),
            (1, APR, 0, 0, 1, None),
            (2, APR, 1, 0, 1, None),
        ],
    )


def test_open_listings_are_censored_at_latest_posting_date(run):
    metro_listings = [
        (1, JAN, 10),
        (1, JAN, 10.5),
        (1, JAN, 31),
        (1, JAN, None),
        (1, JAN, 50),
    ]
    assert_same_rows(
        run(
            "time_on_market_survival",
            **make_listing_tables(*metro_listings, (9, FEB, 0))
        ),
        [
            ("metro", 10, 5, 2, 0.6),
            ("metro", 31, 3, 1, 0.4),
            ("metro", 50, 1, 1, 0.0),
            ("province", 0, 1, 1, 0.0),
        ],
    )


def test_market_segment_search_keeps_ties_at_rank_cutoff(run):
    fast_sales_by_city = [15] * 49 + [10] * 3 + [5] * 49
    flats = [(20 * city_id + n, city_id) for city_id in range(101) for n in range(20)]
    adverts = [
        (flat_id, JAN, 30 if flat_id % 20 < fast_sales_by_city[city_id] else 31)
        for flat_id, city_id in flats
    ]
    segments_df = run("market_segment_search", flats=flats, advertisement=adverts)
    assert_same_rows(
        segments_df.select(
            "city_id", "count_advert", "count_fast", "excess_fast", "segment_rank"
        ),
        [(city_id, 20, 15, 5.0, 1) for city_id in range(49)]
        + [(city_id, 20, 10, 0.0, 50) for city_id in (49, 50, 51)],
    )


def test_comparable_prices_use_listings_from_preceding_90_days(run):
    dated_prices = [(JAN, 100), (JAN, 300), ("2016-03-31", 400), (APR, 800)]
    assert_same_rows(
        run(
            "comparable_prices",
            **make_listing_tables(
                *((1, day, None, price) for day, price in dated_prices)
            )
        ),
        [
            (0, 10.0, 0, None, None),
            (1, 30.0, 0, None, None),
            (2, 40.0, 2, 20.0, 2.0),
            (3, 80.0, 1, 40.0, 2.0),
        ],
    )


def test_price_trend_ratio_is_null_when_comparison_quarter_is_missing(run):
    dated_prices = [
        (JAN, 100),
        (MAR, 300),
        (APR, 100),
        (APR, 300),
        (APR, 9000),
        ("2017-01-05", 500),
    ]
    assert_same_rows(
        run(
            "price_trend",
            **make_listing_tables(
                *((1, day, None, price) for day, price in dated_prices)
            )
        ),
        [
            (1, JAN, 2, 20.0, None, None),
            (1, APR, 3, 30.0, 1.5, None),
            (1, date(2017, 1, 1), 1, 50.0, None, 2.5),
        ],
    )


def test_sales_periods_by_year(run):
    tables = make_listing_tables(
        (1, JAN, 30), (1, JAN, 1), (1, FEB, 30.5), (1, MAR, None), (1, None, 181)
    )
    assert_same_rows(
        run("bucket_by_ranges", **tables),
        [
            (2016, "up_to_1m", 2, 0.5),
            (2016, None, 1, 0.25),
            (2016, "on_sale", 1, 0.25),
            (None, "over_6m", 1, 1.0),
        ],
    )


def test_seasonal_profile_excludes_partial_years(run):
    metro_listings = [
        (1, MAR, 10, 100),
        (1, "2017-03-09", None, 300),
        (1, JAN, 4, 50),
        (1, FEB, 6, 70),
    ]
    assert_same_rows(
        run(
            "seasonal_profile",
            **make_listing_tables(
                *metro_listings, (1, "2019-01-01", 1, 1), (2, APR, 8, 90)
            )
        ),
        [
            ("metro", 3, 2, 0.5, 20.0, 10.0, 1),
            ("metro", 1, 1, 0.25, 5.0, 4.0, 2),
            ("metro", 2, 1, 0.25, 7.0, 6.0, 3),
            ("province", 4, 1, 1.0, 9.0, 8.0, 1),
        ],
    )


def test_region_distribution_gap_breaks_ties_by_lowest_value(run):
    gaps_df = run(
        "region_distribution_gap",
        **make_listing_tables((1, JAN, 1), (1, JAN, 9), (2, JAN, 5))
    )
    assert_same_rows(
        gaps_df.filter("feature IN ('days_exposition', 'rooms', 'balcony')"),
        [
            ("days_exposition", 2, 1, 1.0, -0.5, False),
            ("rooms", 2, 1, 1.0, 0.0, False),
            ("balcony", 0, 0, None, None, None),
        ],
    )


def test_price_history_skips_deletes_duplicates_and_null_prices(run):
    changed_at = datetime(2019, 6, 1, 12)
    price_by_seq = {3: 100, 4: 80, 5: None, 7: 80, 9: 100}
    changes = [
        (seq, 1, changed_at, 0, JAN, None, price) for seq, price in price_by_seq.items()
    ]
    history_df = run(
        "advert_price_history",
        advertisement=[(1, JAN, None, 100)],
        advert_changes=[*changes, changes[1], (6, 1, changed_at, 1)],
    )
    assert sorted(map(tuple, history_df.collect())) == [
        (1, 1, 100, None, None, 4, None),
        (1, 2, 80, 4, changed_at, 9, 0.8),
        (1, 3, 100, 9, changed_at, None, 1.25),
    ]


def test_locality_stock_applies_latest_change(run):
    tables = make_listing_tables(
        (1, JAN, None, 100), (1, JAN, None, 200), (2, JAN, 5, 1), (None, JAN, None)
    )
    changes = [
        (5, 0, None, 0, JAN, 12, 100),
        (4, 0, None, 1),
        (6, 2, None, 1),
        (7, OUTLIER[0], None, 0, JAN, None, 400),
        (8, 77, None, 0, JAN, None, 1),
    ]
    stock_df = run("stream_locality_stock", **tables, advert_changes=changes)
    assert_same_rows(stock_df, [(1, 2, 1, 300.0, 12.0), (None, 1, 0, None, None)])


def test_bootstrap_probabilities_and_confidence_intervals(run):
    # Dale's mean is below the leaders' 10 days unless its one slow sale is sampled at least twice.
    days_by_city = {
        2: [10] * 23,
        3: [11] * 22,
        4: [12] * 21,
        5: [5] * 19 + [55],
        6: [None] * 30,
        7: [1],
    }
    tables = make_listing_tables(
        *(
            (city_id, JAN, days)
            for city_id, durations in days_by_city.items()
            for days in durations
        )
    )
    tables["flats"].append((-2, *OUTLIER[1:]))
    tables["city"] = list(
        zip(days_by_city, ["Ash", "Birch", "Cole", "Dale", "Elm", "Fir"])
    )
    *leader_rows, dale_row = sorted(
        map(tuple, run("locality_speed_confidence", **tables).collect())
    )
    assert leader_rows == [
        ("Ash", 23, 10, 10, 10, True, None),
        ("Birch", 22, 11, 11, 11, True, None),
        ("Cole", 21, 12, 12, 12, True, None),
    ]
    assert dale_row == ("Dale", 20, 7.5, 5, 12.5, False, pytest.approx(0.736, abs=0.03))
