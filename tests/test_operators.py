"""Compare generic operators with reference implementations on data with many ties and a hot key."""

import random
import statistics
from fractions import Fraction
from math import ceil, dist

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    stddev,
    struct,
    xxhash64,
)

from tallyhouse.operators.bootstrap import bootstrap_means
from tallyhouse.operators.components import connected_components, local_stars
from tallyhouse.operators.gram import gram_matrix
from tallyhouse.operators.joins import filter_by_keys
from tallyhouse.operators.neighbours import nearest_neighbours
from tallyhouse.operators.ordering import (
    with_sequence_columns,
    quantile_segments,
    running_totals,
)
from tallyhouse.operators.quantiles import (
    distribution,
    group_medians,
    median,
    percentile,
)
from tallyhouse.operators.sampling import stratified_sample
from tallyhouse.operators.statistics import (
    kruskal_wallis,
    rank_correlations,
    welch_test,
)
from tallyhouse.operators.trimming import (
    PercentileLimit,
    percentile_bounds,
    trim_outliers,
)
from tests.failures import losing_shuffles
from tests.support import assert_same_rows, components_of, create_df, collect_rows


@pytest.fixture
def skewed():
    rng = random.Random(2)
    groups = ["hot"] * 12 + [None, None, "a", "b", "c"]
    values = [None, 7, 7, 7, *range(-5, 9)]
    rows = [(id, rng.choice(groups), rng.choice(values)) for id in range(400)]
    return [*rows, (400, "alone", 3), (401, "blank", None)]


SKEWED_SCHEMA = "id bigint, key string, x bigint"


def test_running_totals_match_native_window(spark, as_if_large, skewed):
    df = create_df(spark, skewed, SKEWED_SCHEMA)
    order = [desc("x"), "id"]
    for partition_cols in ([], ["key"]):
        window = Window.partitionBy(*partition_cols)
        expected = df.select(
            "*", F.sum("id").over(window.orderBy(*order)), F.sum("id").over(window)
        )
        assert_same_rows(
            running_totals(df, order, {"ids": col("id")}, partition_cols), expected
        )


def test_sequence_columns_match_native_window_with_duplicate_rows(
    spark, as_if_large, skewed
):
    df = create_df(spark, [*skewed, *[(0, "hot", 7)] * 300], SKEWED_SCHEMA).drop("id")
    window = Window.partitionBy("key").orderBy("x")
    key = struct("x")
    expected = df.select(
        "*", *(f.over(window) for f in (row_number(), lag(key), lead(key)))
    )
    assert_same_rows(with_sequence_columns(df, ["key"], ["x"]), expected)


@pytest.mark.parametrize("others", [[], ["x"]])
def test_sequence_columns_span_slices_of_distinct_rows(
    spark, as_if_large, skewed, others
):
    df = create_df(spark, skewed, SKEWED_SCHEMA).withColumn(
        "gap", nullif(col("id") % 3, lit(0))
    )
    df = df.select("key", "gap", "id", *others)
    order = ["gap", "id"]
    window = Window.partitionBy("key").orderBy(*order)
    key = struct(*order)
    expected = df.select(
        "*", *(f.over(window) for f in (row_number(), lag(key), lead(key)))
    )
    assert_same_rows(with_sequence_columns(df, ["key"], order), expected)


def test_sequence_columns_are_unchanged_after_shuffle_output_loss(
    spark, as_if_large, skewed
):
    df = create_df(spark, skewed, SKEWED_SCHEMA)
    with losing_shuffles(spark):
        result = with_sequence_columns(df, ["key"], ["x", "id"]).toArrow()
    assert_same_rows(result, with_sequence_columns(df, ["key"], ["x", "id"]))


@pytest.mark.parametrize("size, tiers", [(8, "aaabbbcc"), (2, "ab"), (3, "abc")])
def test_quantile_segments_assign_remainder_to_first_segments(spark, size, tiers):
    segments = quantile_segments(spark.range(size), ["id"], "abc").select(
        "id", "segment"
    )
    assert_same_rows(segments, list(enumerate(tiers)))


def test_grouped_medians_and_percentiles_are_exact(spark, as_if_large, skewed):
    result = distribution(
        create_df(spark, skewed, SKEWED_SCHEMA), "x", by=["key"]
    ).groupBy("key")
    expected = []
    for key in {key for _, key, _ in skewed}:
        xs = sorted(x for _, group, x in skewed if group == key and x is not None)
        stats = (
            (statistics.median(xs), xs[-(-len(xs) * 7 // 100) - 1])
            if xs
            else (None, None)
        )
        expected.append((key, *stats))
    assert_same_rows(result.agg(median("x"), percentile("x", 0.07)), expected)


def test_bucketed_group_medians_are_exact(spark, as_if_large, skewed):
    rows = [*skewed, (402, "apart", -40), (403, "apart", 9000)]
    rows += [(n, "dense", 10**6 + n * n) for n in range(300)]
    values = {
        key: [x for _, group, x in rows if group == key and x is not None]
        for _, key, _ in rows
    }
    expected = [
        (key, len(xs), statistics.median(xs)) for key, xs in values.items() if xs
    ]
    assert_same_rows(
        group_medians(create_df(spark, rows, SKEWED_SCHEMA), "x", ["key"]), expected
    )


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(st.none() | st.floats(allow_nan=False, allow_infinity=False), max_size=120)
)
@example([1e9 + step * 2**-23 for step in range(300)] + [1e9 + 1e5])
@example([float(number) for number in range(1, 101)])
@example([5e-324, -5e-324, 0.0, -0.0, 1.7e308, -1.7e308, None])
def test_percentile_bounds_are_exact_for_finite_values(spark, values):
    limits = [
        PercentileLimit("x", fraction) for fraction in (0.01, 0.07, 0.5, 0.99, 1.0)
    ]
    bounds = percentile_bounds(create_df(spark, zip(values), "x double"), limits)
    sorted_values = sorted(value for value in values if value is not None)
    for limit in limits:
        rank = ceil(Fraction(str(limit.fraction)) * len(sorted_values))
        assert bounds[limit] == (sorted_values[rank - 1] if sorted_values else None)


def test_trim_outliers_drops_constant_values_and_ignores_all_null_column(spark):
    df = create_df(
        spark,
        [(1, 5, None), (2, 5, None), (3, None, None)],
        "id int, same int, none int",
    )
    assert collect_rows(
        trim_outliers(df, [PercentileLimit("same", 0.99)]).select("id")
    ) == [(3,)]
    assert (
        trim_outliers(
            df, [PercentileLimit("none", 0.99), PercentileLimit("none", 0.01, False)]
        ).count()
        == 3
    )


def test_gram_matrix_matches_numpy_across_tiles_and_batches(spark, as_if_large):
    rng = np.random.default_rng(3)
    matrix = rng.random((60, 11)) * (rng.random((60, 11)) < 0.2)
    entries = [
        (int(r), int(c) - 5, float(matrix[r, c])) for r, c in zip(*matrix.nonzero())
    ]
    result = gram_matrix(
        create_df(spark, entries, "r int, c int, v double"), "r", "c", "v", tile=4
    )
    upper = np.triu(matrix.T @ matrix)
    expected = [
        (int(a) - 5, int(b) - 5, float(upper[a, b])) for a, b in zip(*upper.nonzero())
    ]
    assert_same_rows(result, expected)


def test_connected_components_on_path_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(4)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((250, leaf) for leaf in range(200, 300)),
        (-8, -9),
        (-9, -8),
    ]
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(70)]
    expected = components_of({node for edge in edges for node in edge}, edges)
    result = connected_components(create_df(spark, edges, "a bigint, b bigint"))
    assert_same_rows(result, list(expected.items()))


@pytest.mark.parametrize("spread", [1, 10**15])
def test_filter_by_keys_with_column_prefilter_returns_exact_matches(spark, spread):
    values = [None, *(2**62 - n * spread for n in range(3000))]
    keys = [(value,) for value in random.Random(9).sample(values, 150) + [None]]
    df = create_df(spark, [(value,) for value in values], "key bigint")
    matched_df = filter_by_keys(df, create_df(spark, keys, "key bigint"), along="key")
    assert_same_rows(matched_df, list(set(keys)))


def test_local_stars_preserve_connected_components():
    edges = np.random.default_rng(10).integers(0, 300, (200, 2))
    roots = components_of(range(300), edges.tolist())
    assert dict(local_stars(edges).tolist()) == {
        n: root for n, root in roots.items() if n != root
    }


def test_bootstrap_distribution_is_independent_of_partitioning(spark, as_if_large):
    rows = [("a", float(value), 1 + value % 3) for value in range(40)]
    values = np.repeat([row[1] for row in rows], [row[2] for row in rows])
    histogram = create_df(spark, rows, "key string, x double, frequency bigint")
    for values_per_part in (3, 100):
        means = bootstrap_means(histogram, "key", "x", 400, values_per_part)
        mean, std_error = means.agg(avg("mean"), stddev("mean")).first()
        assert mean == pytest.approx(values.mean(), abs=0.25)
        assert std_error == pytest.approx(values.std() / len(values) ** 0.5, rel=0.15)
    assert_same_rows(
        bootstrap_means(histogram.repartition(3), "key", "x", 400, 100), means
    )


def test_nearest_neighbours_are_exact_across_densities(spark, as_if_large):
    rng = random.Random(5)

    def generate_points(first_id, count):
        scales = rng.choices([0, 1e-6, 0.01, 1, 1, 50, 1e6], k=count)
        return [
            (
                first_id + n,
                rng.choice([1, 1, 1, 2]),
                3 + rng.gauss(0, scale),
                rng.gauss(0, scale),
            )
            for n, scale in enumerate(scales)
        ]

    queries = [*generate_points(0, 150), (900, 3, 0.0, 0.0), (901, 4, 0.0, 0.0)]
    candidates = [*generate_points(1000, 500), (1900, 3, 9.0, 9.0), (1901, 5, 0.0, 0.0)]
    schema = "id bigint, part int, x double, y double"
    result = nearest_neighbours(
        create_df(spark, queries, schema),
        create_df(spark, candidates, schema),
        "part",
        ["x", "y"],
        k=3,
    )
    expected = []
    for id, key, *point in queries:
        nearest = sorted(
            (dist(point, xy), other_id)
            for other_id, group, *xy in candidates
            if group == key
        )
        expected += [
            (id, n, other_id, distance)
            for n, (distance, other_id) in enumerate(nearest[:3], start=1)
        ]
    assert_same_rows(result, expected)


def test_stratified_sample_selects_lowest_hashes(spark, as_if_large):
    df = spark.range(9000).withColumn("part", nullif(col("id") % 7 % 3, lit(2)))
    sample = stratified_sample(df, ["part"], "id", lambda size: lit(777), seed=9)
    rank = row_number().over(Window.partitionBy("part").orderBy(xxhash64(lit(9), "id")))
    expected = df.withColumn("place", rank).where("place <= 777")
    assert_same_rows(sample.select("id"), expected.select("id"))


def test_rank_correlation_averages_tied_ranks(spark, as_if_large, skewed):
    rows = [(key, x, 1.5, id % 13 + (x or 0)) for id, key, x in skewed]
    df = create_df(spark, rows, "key string, x int, constant double, y int")
    expected = []
    for key in {row[0] for row in rows}:
        group_pdf = pd.DataFrame(
            [(x, y) for group, x, _, y in rows if group == key], dtype=float
        )
        pairs = group_pdf.dropna()
        rho = float(pairs.rank().corr()[0][1]) if len(pairs) > 1 else None
        expected += [
            (key, "x", len(pairs), rho),
            (key, "constant", len(group_pdf), None),
        ]
    assert_same_rows(
        rank_correlations(df, ["x", "constant"], "y", by=["key"]), expected
    )


def test_welch_requires_nonzero_variance_and_two_rows_per_group(spark):
    rows = [
        (n < 3, 0.1 if n < 3 else 0.7, float(n * n), 1.0 if n < 4 else None)
        for n in range(7)
    ]
    df = create_df(
        spark, rows, "first boolean, flat double, square double, lone double"
    )
    result = welch_test(df, ["flat", "square", "lone"], col("first"))
    a = statistics.variance([0, 1, 4]) / 3
    b = statistics.variance([9, 16, 25, 36]) / 4
    square_row = (
        "square",
        (5 / 3 - 21.5) / (a + b) ** 0.5,
        (a + b) ** 2 / (a * a / 2 + b * b / 3),
    )
    assert_same_rows(
        result.select("measure", "t_statistic", "degrees_of_freedom"),
        [("flat", None, None), square_row, ("lone", None, None)],
    )


@pytest.mark.parametrize(
    "histogram, statistic",
    [
        ([(1, 1, 1), (1, 2, 1), (2, 3, 1), (2, 4, 1)], 2.4),
        ([(1, 1, 2), (2, 3, 2)], 3.0),
        ([(1, 5, 3), (2, 5, 4)], None),
        ([(1, 5, 3), (1, 6, 4)], None),
    ],
)
def test_kruskal_wallis_corrects_for_ties(spark, histogram, statistic):
    df = create_df(spark, histogram, "part int, x int, frequency bigint")
    (result,) = {row.h_statistic for row in kruskal_wallis(df, "part", "x").collect()}
    assert result == pytest.approx(statistic)
