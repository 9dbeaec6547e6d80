"""Test that approximate queries stay within their error bounds."""

from bisect import bisect_left, bisect_right
from math import ceil

from tallyhouse.catalog import queries
from tallyhouse.housing.listings import OUTLIER_LIMITS
from tests.support import collect_rows, sql


def run(name, spark, folder):
    return collect_rows(queries()[name](spark, folder))


def is_within_tolerance(estimate, exact):
    return estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def is_within_rank_error(value, sorted_values, quantile, error):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    target_rank = ceil(quantile * len(sorted_values))
    tolerance = error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_item_reach(spark, any_folder):
    exact = sql(
        any_folder,
        """SELECT item_code, count(*), count(DISTINCT id) FROM purchases
           WHERE amount > 0 AND id IS NOT NULL AND item_code IS NOT NULL
           GROUP BY ROLLUP (item_code)""",
    )
    expected = {item: counts for item, *counts in collect_rows(exact)}
    _, exact_total_buyers = expected.pop(None)
    for item, sales, buyers, total_buyers, reach in run(
        "approx_item_reach", spark, any_folder
    ):
        exact_sales, exact_buyers = expected.pop(item)
        assert sales == exact_sales and is_within_tolerance(buyers, exact_buyers)
        assert is_within_tolerance(total_buyers, exact_total_buyers) and reach == min(
            1, buyers / total_buyers
        )
    assert not expected


def test_buyer_rollup(spark, any_folder):
    exact = sql(
        any_folder,
        """SELECT grain, date_trunc(grain, date)::DATE, count(*), count(DISTINCT id)
           FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM purchases)
           WHERE amount > 0 AND id IS NOT NULL AND date IS NOT NULL GROUP BY ALL""",
    )
    expected = {(grain, start): counts for grain, start, *counts in collect_rows(exact)}
    for grain, start, sales, buyers in run("approx_buyer_rollup", spark, any_folder):
        exact_sales, exact_buyers = expected.pop((grain, start))
        assert sales == exact_sales and is_within_tolerance(buyers, exact_buyers)
    assert not expected


def test_amount_quantiles(spark, any_folder):
    exact_sql = """SELECT item_code, list(amount::DOUBLE ORDER BY amount) FROM purchases
               WHERE amount IS NOT NULL AND item_code IS NOT NULL GROUP BY ALL"""
    amounts = dict(collect_rows(sql(any_folder, exact_sql)))
    result = sorted(run("approx_amount_quantiles", spark, any_folder))
    expected_keys = [
        (item, percentile)
        for item in sorted(amounts)
        for percentile in (1, 25, 50, 75, 99)
    ]
    assert [row[:2] for row in result] == expected_keys
    assert result == sorted(result, key=lambda row: (row[0], row[3]))
    for item, percentile, non_null_count, estimate in result:
        assert non_null_count == len(amounts[item])
        assert is_within_rank_error(
            estimate, amounts[item], percentile / 100, error=0.001
        )


def test_outlier_limits(spark, any_folder):
    ((*bounds, flat_count, inlier_count),) = run(
        "approx_percentile_bounds", spark, any_folder
    )
    flats = sql(any_folder, "FROM flats").to_pandas()
    is_inlier = flats.total_area.notna()
    for limit, bound in zip(OUTLIER_LIMITS.values(), bounds, strict=True):
        values = flats[limit.column]
        sorted_values = sorted(values.dropna())
        assert (
            is_within_rank_error(bound, sorted_values, limit.fraction, error=0.0005)
            if sorted_values
            else bound is None
        )
        is_inlier &= values.isna() | (values < bound if limit.upper else values > bound)
    assert (flat_count, inlier_count) == (len(flats), is_inlier.sum())


def test_heavy_buyers(spark, any_folder):
    exact_sql = "SELECT id, count(*) FROM purchases WHERE amount > 0 AND id IS NOT NULL GROUP BY id"
    counts = dict(collect_rows(sql(any_folder, exact_sql)))
    total = sum(counts.values())
    heavy_hitters = [
        (buyer_id, count, total)
        for buyer_id, count in counts.items()
        if count > 0.002 * total
    ]
    assert sorted(run("approx_heavy_buyers", spark, any_folder)) == sorted(
        heavy_hitters
    )
