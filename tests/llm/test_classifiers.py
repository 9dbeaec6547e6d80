"""Tests for classifier accuracy on held-out documents, label leakage and edge-case inputs.

The abusive sentences are synthetic test data.
"""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.llm import queries, recipe
from tallyhouse.llm.boosting import BoostedTrees, Isotonic
from tallyhouse.llm.lexicon import Lexicon
from tallyhouse.llm.quality import QualityModel
from tallyhouse.llm.toxicity import INSULTS, ToxicityModel, features
from tallyhouse.llm.training import Examples, sample_labelled_examples
from tests.llm.corpora import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, create_df


def make_labelled_examples(count):
    """Build examples where every fourth text has label 1 and words with a synthetic stem."""
    labels = np.arange(count) % 4 == 0
    texts = [
        random_text(n, 30) + f" zorblak{n:c} zorblim" * int(n % 4 == 0)
        for n in range(count)
    ]
    return Examples(pa.array(texts, pa.string()), labels)


@pytest.mark.parametrize(
    "query, label, least_recall",
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_held_out_accuracy(spark, data_folder, query, label, least_recall):
    folder = str(data_folder / "sf0.1")
    scored_df = query(spark, folder).join(
        recipe.read(spark, folder, "labels"), "doc_id"
    )
    held_out = scored_df.where("held_out").toPandas()
    assert held_out.predicted[held_out[label] == 1].mean() >= least_recall
    assert held_out.predicted[held_out[label] == 0].mean() <= 0.02
    assert abs(held_out.score.mean() - held_out[label].mean()) < 0.02


def test_held_out_labels_do_not_affect_scores(spark, sample_folder):
    docs, labels = (
        recipe.read(spark, sample_folder, name) for name in ("documents", "labels")
    )
    docs = docs.where("length(text) < 500")
    for fit, label in (
        (recipe.quality_model, "quality"),
        (recipe.toxicity_model, "toxic"),
    ):
        flipped = when(recipe.is_held_out(label), 1 - col(label)).otherwise(col(label))
        models = [
            fit(docs, labels),
            fit(docs.repartition(3), labels.withColumn(label, flipped)),
        ]
        assert_same_rows(
            *(model.score(docs).select("doc_id", "score") for model in models)
        )


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    docs = documents(spark, [(n, f"{n:010}") for n in range(50)] + edge_case_rows())
    edge_cases = [(None, 1), (900, 0), (901, None), (903, 0), (903, 1), (777, 1)]
    labels = create_df(
        spark, [(n, n % 2) for n in range(50)] + edge_cases, "doc_id bigint, label int"
    )
    valid_labels = labels.where("doc_id < 50")
    assert len(sample_labelled_examples(docs, valid_labels, max_rows=7).texts) == 7
    assert len(sample_labelled_examples(docs, valid_labels, max_bytes=95).texts) == 9
    sample = sample_labelled_examples(docs, labels.subtract(valid_labels))
    assert sorted(zip(sample.texts.to_pylist(), sample.labels)) == [
        ("", 0),
        (random_text(901, 80), 1),
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 80])
@pytest.mark.parametrize("model_type", [QualityModel, ToxicityModel])
def test_edge_case_scores_match_single_row_predictions(
    spark, as_if_large, model_type, count
):
    model = model_type.fit(make_labelled_examples(count))
    rows = edge_case_rows()
    expected = [
        (row[0], float(model.predict(pa.array([row[1] or ""]))[0])) for row in rows
    ]
    assert (
        all(0 <= score <= 1 for _, score in expected)
        and expected[0][1] == expected[1][1] == 0
    )
    assert_same_rows(
        model.score(documents(spark, rows)).select("doc_id", "score"), expected
    )
    assert model.score(documents(spark, [])).collect() == []


def test_learned_stem_detects_unseen_and_obfuscated_words_at_end_of_text(spark):
    texts = [
        random_text(500, 30) + suffix
        for suffix in ("", " Zorblo zorblet", " z0rblo Z0RBL3T")
    ]
    docs = documents(spark, list(enumerate(texts)))
    filtered_df = ToxicityModel.fit(make_labelled_examples(80)).drop_toxic(docs, 0.3)
    assert_same_rows(filtered_df, docs.where("doc_id = 0"))


def test_toxicity_features():
    texts = pa.array(["You stup1d fool", "idiot", "you SEE it!!", "sooo"])
    actual = features(texts, Lexicon.of(INSULTS), Lexicon.of([]))
    assert actual["given"].tolist() == [1, 1, 0, 0]
    assert actual["second_person_proximity_density"].tolist() == [1 / 3, 0, 0, 0]
    assert actual["disguised_abuse_density"].tolist() == [1 / 3, 0, 0, 0]
    assert (actual["capital_rate"][2], actual["punctuation_rate"][2]) == (
        3 / 12,
        2 / 12,
    )
    assert actual["stretched_rate"].tolist() == [0, 0, 0, 1 / 4]


def test_boosted_trees_learn_feature_interaction():
    samples = np.random.default_rng(8).random((2000, 3))
    labels = (samples[:, 0] > 0.3) ^ (samples[:, 2] > 0.6)
    margins = BoostedTrees.fit(samples[:1000], labels[:1000]).margins(samples[1000:])
    assert ((margins > 0) == labels[1000:]).mean() > 0.97


def test_calibration_pools_adjacent_violators():
    margins = np.array([1.0, 2, 3, 4, 4, 5])
    labels = np.array([0, 1, 0, 0, 1, 1])
    assert Isotonic.fit(margins, labels)(np.arange(7)).tolist() == [
        0,
        0,
        0.5,
        0.5,
        0.5,
        1,
        1,
    ]
