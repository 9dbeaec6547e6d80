"""Test models for holdout accuracy, data leakage and handling of degenerate input."""

from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, lit, rand, randn

from tallyhouse.catalog import queries
from tallyhouse.models.learning import fit
from tallyhouse.models.recommendations import item_recommendations
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.tables import read_tables
from tests.support import add_file, assert_same_rows, collect_rows, sql, write_tables

MODELS = queries("models")


@cache
def run(name, spark, folder):
    result = MODELS[name](spark, folder).toArrow().to_pandas()
    return result.sort_values(list(result.columns[:2]), ignore_index=True)


def copy_with_replaced_columns(source, target, table, replacement):
    """Copy the source tables, replacing columns in one table, and return the target path."""
    for name in SCHEMAS:
        columns = f"* REPLACE ({replacement})" if name == table else "*"
        add_file(target, name, sql(source, f"SELECT {columns} FROM {name}"))
    return str(target)


def area_under_curve(labels, scores):
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_payer_propensity_meets_auc_threshold(spark, sample_folder):
    predictions = run("payer_propensity", spark, sample_folder)
    buyers_sql = """SELECT id, payer IS NOT NULL AND id % 5 = 0 FROM players
                WHERE id IN (SELECT id FROM purchases WHERE amount > 0)"""
    assert_same_rows(
        list(zip(predictions.id, predictions.held_out)), sql(sample_folder, buyers_sql)
    )
    held_out = predictions[predictions.held_out]
    assert area_under_curve(held_out.payer, held_out.score) >= 0.68


def test_churn_model_meets_auc_threshold(spark, sample_folder):
    predictions = run("buyer_churn_model", spark, sample_folder)
    labels_sql = """SELECT id, max(quarter(date)) = 3 FROM purchases
                  WHERE amount > 0 AND id IS NOT NULL AND year(date) = 2023
                  GROUP BY id HAVING bool_or(quarter(date) = 3)"""
    assert_same_rows(
        list(zip(predictions.id, predictions.churned)), sql(sample_folder, labels_sql)
    )
    assert area_under_curve(predictions.churned, predictions.score) >= 0.75


def test_clusters_are_compact_and_numbered_by_size(spark, sample_folder):
    buyers = run("buyer_clusters", spark, sample_folder)
    points = np.c_[
        np.log(buyers.count_buy), np.log(buyers.avg_amount), buyers.share_micro
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = buyers.cluster_no.to_numpy() - 1
    sizes = np.bincount(labels).tolist()
    assert len(sizes) == 5 and sizes == sorted(sizes, reverse=True)
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.4 * (points**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95


def test_recommendations_exclude_purchased_items_and_beat_popularity_baseline(
    spark, sample_folder
):
    items_by_split = {True: defaultdict(set), False: defaultdict(set)}
    sales_sql = """SELECT date < '2023-07-01', id, item_code FROM purchases
               JOIN item_catalog USING (item_code)
               WHERE amount > 0 AND id IS NOT NULL AND date IS NOT NULL"""
    for is_train, id, item in collect_rows(sql(sample_folder, sales_sql)):
        items_by_split[is_train][id].add(item)
    train_items = items_by_split[True]
    test_items = items_by_split[False]
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    recs_by_buyer = run("item_recommendations", spark, sample_folder).groupby("id")
    assert set(recs_by_buyer.groups) == set(train_items)
    hits = baseline_hits = 0
    for id, recs in recs_by_buyer:
        candidates = [item for item in best_sellers if item not in train_items[id]]
        assert (
            list(recs.item_rank) == [1, 2, 3, 4, 5]
            and recs.score.is_monotonic_decreasing
        )
        assert len(set(recs.item_code) & set(candidates)) == 5
        hits += bool(test_items[id] & set(recs.item_code))
        baseline_hits += bool(test_items[id] & set(candidates[:5]))
    assert hits > 1.2 * baseline_hits


def test_recommendations_are_unchanged_when_catalog_exceeds_broadcast_limit(
    spark, awkward_folder
):
    tables = read_tables(spark, awkward_folder, "purchases", "item_catalog")
    multi_pass_rows = collect_rows(
        item_recommendations(*tables, count=2, max_weights=10)
    )
    assert multi_pass_rows
    assert_same_rows(multi_pass_rows, item_recommendations(*tables, count=2))


def test_price_model_has_low_holdout_error(spark, sample_folder):
    predictions = run("listing_price_model", spark, sample_folder)
    held_out = predictions[predictions.held_out]
    assert len(held_out) > 1000
    assert (
        held_out.predicted_price / held_out.last_price.astype(float) - 1
    ).abs().median() <= 0.12


def test_fast_sale_model_meets_auc_threshold_on_holdout_year(spark, sample_folder):
    predictions = run("fast_sale_model", spark, sample_folder)
    listings = sql(
        sample_folder,
        """SELECT id, year(first_day_exposition) AS year,
                  if(year <= 2018, coalesce(days_exposition <= 90, false), NULL) AS fast
           FROM advertisement JOIN flats USING (id)
           WHERE year IS NOT NULL AND last_price > 0 AND total_area > 0 ORDER BY id""",
    )
    assert list(zip(predictions.id, predictions.sold_fast)) == collect_rows(
        listings.select(["id", "fast"])
    )
    held_out = predictions[listings["year"].to_numpy() == 2018]
    assert area_under_curve(held_out.sold_fast, held_out.score) >= 0.68


def test_forecast_beats_seasonal_naive_baseline(spark, sample_folder):
    counts_sql = """SELECT city_id, year(first_day_exposition), month(first_day_exposition), count(*)
                FROM advertisement JOIN flats USING (id) WHERE city_id IS NOT NULL GROUP BY ALL"""
    postings, train_counts = Counter(), Counter()
    for city, year, month, count in collect_rows(sql(sample_folder, counts_sql)):
        postings[city, year, month] = count
        train_counts[city] += count * (year in (2015, 2016, 2017))
    result = run("posting_forecast", spark, sample_folder)
    assert Counter(result.city_id) == {
        city: 12 for city, total in train_counts.items() if total >= 20
    }
    keys = list(zip(result.city_id, (start.month for start in result.month_start)))
    assert list(result.actual) == [postings[city, 2018, month] for city, month in keys]
    last_year = [postings[city, 2017, month] for city, month in keys]
    error, baseline_error = (
        (result.actual - x).abs().sum() for x in (result.forecast, last_year)
    )
    assert error <= 0.8 * baseline_error


def test_attributions_sum_to_prediction_and_have_expected_signs(spark, sample_folder):
    attributions = run("sale_speed_attribution", spark, sample_folder)
    totals = attributions.drop(columns=["id", "expected_days"]).sum(axis=1)
    assert np.allclose(totals, attributions.expected_days)

    listings_sql = "FROM flats JOIN advertisement USING (id) ORDER BY id"
    listings = sql(sample_folder, listings_sql).to_pandas()
    assert list(attributions.id) == list(listings.id)
    assert attributions.expected_days.rank().corr(listings.days_exposition.rank()) > 0.3
    assert (attributions.rooms_days[listings.rooms == 4] > 0).all()
    assert (attributions.rooms_days[listings.rooms == 1] < 0).all()
    assert (attributions.rooms_days[listings.rooms.isna()] == 0).all()

    predicted = attributions.expected_days
    baseline = attributions.baseline_days
    city_effect = (
        np.log(predicted / baseline)
        * attributions.locality_days
        / (predicted - baseline)
    )
    assert city_effect.groupby(listings.city_id).std().max() < 1e-6


def test_single_city_fit_is_comparable_to_full_dataset_fit(
    spark, sample_folder, tmp_path
):
    city_flats_sql = (
        "FROM flats SEMI JOIN (FROM city WHERE city = 'Velmarsk') USING (city_id)"
    )
    add_file(tmp_path, "flats", sql(sample_folder, city_flats_sql))
    add_file(tmp_path, "advertisement", sql(sample_folder, "FROM advertisement"))
    city_fit = run("sale_speed_attribution", spark, str(tmp_path)).set_index("id")
    full_fit = (
        run("sale_speed_attribution", spark, sample_folder)
        .set_index("id")
        .loc[city_fit.index]
    )
    assert city_fit.price_days.abs().mean() == pytest.approx(
        full_fit.price_days.abs().mean(), rel=0.2
    )
    assert city_fit.expected_days.corr(full_fit.expected_days) > 0.9

    predictions = run("fast_sale_model", spark, str(tmp_path))
    test_adverts = sql(
        sample_folder, "FROM advertisement WHERE year(first_day_exposition) = 2018"
    )
    held_out = predictions[predictions.id.isin(test_adverts["id"].to_numpy())]
    assert area_under_curve(held_out.sold_fast, held_out.score) >= 0.69


def test_fit_recovers_known_coefficients_with_constant_features(spark):
    constants = {"same": lit(11.53), "blank": lit(None).cast("double")}
    df = spark.range(20_000).withColumns({"a": randn(100), "b": rand(200), **constants})
    probability = 1 / (1 + exp(-(0.8 * col("a") - 1.5 * col("b"))))
    df = df.withColumn("outcome", rand(300) < probability)
    model = fit(df, ["a", "same", "b", "blank"], col("outcome"), "binomial")
    expected = {"a": 0.8, "same": 0, "b": -1.5, "blank": 0}
    assert model.coefficients == pytest.approx(expected, rel=0.1)
    assert fit(df, ["same"], col("b")).baseline == pytest.approx(0.5, abs=0.01)


@pytest.mark.parametrize(
    "name, output, table, replacement",
    [
        (
            "payer_propensity",
            "score",
            "players",
            "if(id % 5 = 0, 1 - payer, payer) AS payer",
        ),
        (
            "buyer_churn_model",
            "score",
            "purchases",
            "if(date >= '2023-10-01', 1, id) AS id",
        ),
        (
            "item_recommendations",
            "score",
            "purchases",
            "if(date >= '2023-07-01', 1, id) AS id",
        ),
        (
            "listing_price_model",
            "predicted_price",
            "advertisement",
            "if(year(first_day_exposition) > 2018 AND last_price > 0, 1, last_price) AS last_price",
        ),
        (
            "fast_sale_model",
            "score",
            "advertisement",
            "if(year(first_day_exposition) > 2017, 1, days_exposition) AS days_exposition",
        ),
        (
            "posting_forecast",
            "forecast",
            "advertisement",
            "if(year(first_day_exposition) > 2017, -id, id) AS id",
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, sample_folder, tmp_path, name, output, table, replacement
):
    result = run(
        name,
        spark,
        copy_with_replaced_columns(sample_folder, tmp_path, table, replacement),
    )
    np.testing.assert_allclose(
        result[output], run(name, spark, sample_folder)[output], rtol=1e-9
    )


@pytest.mark.parametrize(
    "name, table, replacement",
    [
        ("payer_propensity", "players", "(id % 5 = 0)::INTEGER AS payer"),
        ("buyer_churn_model", "purchases", "TIMESTAMP '2023-08-01' AS date"),
        ("fast_sale_model", "advertisement", "5::DOUBLE AS days_exposition"),
    ],
)
def test_scores_are_constant_without_both_classes(
    spark, awkward_folder, tmp_path, name, table, replacement
):
    scores = run(
        name,
        spark,
        copy_with_replaced_columns(awkward_folder, tmp_path, table, replacement),
    ).score
    assert (
        len(scores) > 1
        and scores.nunique(dropna=False) == 1
        and scores.between(0, 1).all()
    )


def test_price_model_requires_at_least_one_training_row(spark, tmp_path):
    flats = [(1, 5, None, 50), (2, None, None, 100)]
    train = (1, "2018-12-31", None, 5000)
    test = (2, "2019-01-01", None, 7)
    full_folder = write_tables(
        tmp_path / "both", {"flats": flats, "advertisement": [train, test]}
    )
    holdout_folder = write_tables(
        tmp_path / "one", {"flats": flats, "advertisement": [test]}
    )
    assert np.allclose(
        run("listing_price_model", spark, full_folder).predicted_price, [5000, 10000]
    )
    assert list(
        run("listing_price_model", spark, holdout_folder).predicted_price.isna()
    ) == [True]


def test_identical_buyers_share_a_cluster(spark, tmp_path):
    purchases = [(id, 1, 5 if id < 4 else 0.1) for id in range(7)]
    clusters = run(
        "buyer_clusters", spark, write_tables(tmp_path, {"purchases": purchases})
    )
    assert list(clusters.cluster_no) == [1, 1, 1, 1, 2, 2, 2]


@pytest.mark.parametrize("name", MODELS)
def test_edge_case_rows_produce_finite_predictions(
    spark, awkward_folder, as_if_large, name
):
    predictions = run(name, spark, awkward_folder).iloc[:, -1]
    assert len(predictions) and np.isfinite(predictions).all()


@pytest.mark.parametrize("name", MODELS)
def test_empty_tables_produce_no_predictions(spark, empty_folder, name):
    assert run(name, spark, empty_folder).empty
