"""Tests that corpus mixing is deterministic and meets its targets in every schedule prefix."""

from collections import Counter

import pytest

from tallyhouse.llm.mixing import CorpusMix, cyclic_weights
from tallyhouse.llm.recipe import build_source_mix
from tests.llm.corpora import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, create_df


def make_multi_source_rows():
    sources = ["a"] * 10 + ["b"] * 100 + ["c"] * 50 + [None] * 40
    return [(n, random_text(n, 10), source) for n, source in enumerate(sources)]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "", source) for source in ("a", None, "é", "B", "a", "")]
    )
    expected = [("", 3.0), ("B", 1.0), ("a", 2.0), ("é", 3.0), (None, 1.0)]
    assert_same_rows(cyclic_weights(docs, (3, 1, 2)), expected)


def test_redistributes_excess_budget_from_capped_sources(spark, as_if_large):
    # With a 3,000-word budget, a and null are capped at twice their size, then c hits its cap.
    targets = {"a": 200.0, "b": 1000.0, "c": 1000.0, None: 800.0}
    mix = build_source_mix(documents(spark, make_multi_source_rows()))
    assert_same_rows(mix.sources.select("source", "target"), list(targets.items()))
    assert dict(mix.report().groupBy("source").sum("taken").collect()) == targets
    reordered_mix = build_source_mix(
        documents(spark, make_multi_source_rows()[::-1], partitions=1)
    )
    assert_same_rows(reordered_mix.schedule, mix.schedule)


def test_prefixes_match_target_proportions_and_exclude_unweighted_sources(spark):
    weights = create_df(
        spark, [("b", 3.0), ("c", 1.0), ("a", 0.0)], "source string, weight double"
    )
    mix = CorpusMix(documents(spark, make_multi_source_rows()), weights, budget=0.4)
    schedule = mix.schedule.orderBy("position").collect()
    assert [row.position for row in schedule] == list(range(1, 81))
    for length in range(4, 81, 4):
        source_counts = Counter(row.source for row in schedule[:length])
        assert source_counts == {"b": 3 * length // 4, "c": length // 4}
    source_b_ids = [row.doc_id for row in schedule if row.source == "b"]
    assert source_b_ids != sorted(source_b_ids)
    assert [row.text for row in mix.in_order().collect()] == [
        random_text(r.doc_id, 10) for r in schedule
    ]


def test_edge_case_rows_are_reported_and_output_matches_copy_counts(spark):
    docs = documents(spark, make_multi_source_rows() + edge_case_rows())
    mix = build_source_mix(docs)
    report = mix.report().collect()
    assert len(report) == docs.count()
    assert all(
        row.taken <= 2 * row.size and (row.size or not row.copies) for row in report
    )
    budget = 1.5 * sum(row.size for row in report)
    assert sum({row.source: row.target for row in report}.values()) == pytest.approx(
        budget
    )
    assert sum(row.taken for row in report) <= budget
    assert mix.documents().columns == docs.columns
    expected_ids = [(row.doc_id,) for row in report for _ in range(row.copies)]
    assert_same_rows(mix.documents().select("doc_id"), expected_ids)
    assert_same_rows(mix.in_order().select("doc_id"), expected_ids)


def test_empty_input(spark):
    assert build_source_mix(documents(spark, [])).report().collect() == []
