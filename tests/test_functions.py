"""Test column expressions against exact arithmetic."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from math import floor

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col, ntile

from tallyhouse.functions.arithmetic import (
    fraction_sort_key,
    rounded_ratio,
    ntile_bucket,
)
from tallyhouse.functions.conditions import bucket_by_ranges
from tallyhouse.functions.dates import days_between, truncate_date, round_days
from tallyhouse.housing.listings import SALES_PERIODS
from tests.support import create_df, collect_rows

cents = st.integers(-(10**11), 10**11)
counts = st.integers(-300, 300) | st.integers(1, 10**15)


def round_exact(value: Fraction, scale: int) -> float:
    magnitude = floor(abs(value) * 10**scale + Fraction(1, 2))
    return (magnitude if value >= 0 else -magnitude) / 10**scale


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.tuples(cents, counts), min_size=50, max_size=200))
@example(
    [
        (2900, 200),
        (-2900, 200),
        (3, 2),
        (100, 0),
        (100, 200_000),
        (10**17 - 1, 2 * 10**17),
    ]
)
def test_rounded_ratio_rounds_half_away_from_zero(spark, pairs):
    df = create_df(
        spark, [(Decimal(a) / 100, b) for a, b in pairs], "a decimal(28,2), b bigint"
    )
    result = df.select(*(rounded_ratio("a", "b", scale) for scale in (2, 5)))
    assert collect_rows(result) == [
        tuple(
            round_exact(Fraction(a, 100 * b), scale) if b else None for scale in (2, 5)
        )
        for a, b in pairs
    ]


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    base = 10**17
    fractions = [
        (base, base + 1),
        (2, 6),
        (base - 1, base),
        (1, 3),
        (0, 5),
        (7, 7),
        (base + 1, base + 2),
    ]
    df = create_df(spark, fractions, "a bigint, b bigint")
    sorted_df = df.orderBy(fraction_sort_key("a", "b"), "a")
    assert collect_rows(sorted_df) == sorted(
        fractions, key=lambda pair: (Fraction(*pair), pair[0])
    )


def test_ntile_bucket_matches_builtin_ntile(spark):
    rows = [(size, rank) for size in range(1, 24) for rank in range(1, size + 1)]
    df = create_df(spark, rows, "size bigint, place bigint")
    for num_buckets in (1, 3, 5):
        builtin_ntile = ntile(num_buckets).over(
            Window.partitionBy("size").orderBy("place")
        )
        result = df.select(
            ntile_bucket(col("place"), col("size"), num_buckets), builtin_ntile
        )
        assert all(actual == expected for actual, expected in collect_rows(result))


def test_sales_periods_leave_gaps_between_whole_days(spark):
    periods = {
        None: [None, -1.0, 0.0, 0.99, 30.5, 90.5],
        "up_to_1m": [1.0, 30.0],
        "1_to_3m": [31.0, 90.0],
        "3_to_6m": [91.0, 180.0],
        "over_6m": [180.5, 5000.0],
    }
    rows = [(days, label) for label, durations in periods.items() for days in durations]
    df = create_df(spark, rows, "days double, label string")
    assert (
        collect_rows(df.select("days", bucket_by_ranges("days", SALES_PERIODS))) == rows
    )


def test_round_days_rounds_half_to_even(spark):
    rows = [(2.5, 2), (2.7, 3), (3.5, 4), (-0.5, 0), (-1.5, -2), (None, None)]
    df = create_df(spark, rows, "days double, whole int")
    assert collect_rows(df.select("days", round_days("days"))) == rows


def test_date_functions_use_calendar_days_and_monday_week_start(spark):
    sunday_night = datetime(2023, 1, 1, 23, 59)
    monday = datetime(2023, 1, 2, 0, 1)
    df = create_df(spark, [(sunday_night, monday)], "a timestamp_ntz, b timestamp_ntz")
    result = df.select(
        days_between("a", "b"), truncate_date("week", "a"), truncate_date("week", "b")
    )
    assert collect_rows(result) == [(1, date(2022, 12, 26), date(2023, 1, 2))]
