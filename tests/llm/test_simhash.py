"""Tests for SimHash fingerprints, near-duplicate pairs and groups against brute-force results."""

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm.simhash import drop_near_duplicates, near_duplicates, near_pairs
from tallyhouse.llm.vantage_tree import VantageTree
from tests.llm.corpora import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, components_of, create_df


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def clustered_points(count):
    """Generate random points with neighbours a small Hamming distance away, and a dense cluster."""
    rng = np.random.default_rng(count)
    centres = rng.integers(0, 2**64, count // 6 + 1, np.uint64)
    points = np.append(np.repeat(centres, 4), np.repeat(centres[0], count // 3))
    for _ in range(2):
        points ^= np.uint64(1) << rng.integers(0, 64, len(points), np.uint64)
    return np.unique(np.append(points, centres))


def all_near_pairs(points, max_distance):
    left, right = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    )
    return np.column_stack([points[left], points[right]])


@pytest.mark.parametrize(
    ("count", "distance"), [(0, 3), (2000, 0), (2000, 3), (600, 9)]
)
def test_vantage_tree_finds_each_near_pair_once(count, distance):
    points = clustered_points(count)
    actual = np.vstack(list(VantageTree(points, leaf_size=4).near_pairs(distance)))
    assert sorted(np.sort(actual).tolist()) == all_near_pairs(points, distance).tolist()


def test_vantage_tree_prunes_nearly_all_leaves():
    points = np.random.default_rng(1).integers(0, 2**64, 200_000, np.uint64)
    tree = VantageTree(points)
    leaf_visits = sum(len(leaves) for _, leaves, _ in tree.route(points[:100], 3))
    assert leaf_visits / 100 < 0.03 * tree.leaves


def test_pairs_across_shards_match_brute_force(spark):
    points = clustered_points(1500)
    fingerprints = create_df(
        spark, [(n,) for n in points.view(np.int64).tolist() * 2], "fingerprint bigint"
    )
    expected = np.sort(all_near_pairs(points, 3).view(np.int64)).tolist()
    assert_same_rows(
        near_pairs(fingerprints, shard_size=100).select("a", "b"), expected
    )


def test_finds_pairs_for_unsampled_outliers(spark, monkeypatch):
    # All but three points in this dense cluster share their lowest byte. About 1/8 are sampled.
    monkeypatch.setattr("tallyhouse.llm.simhash._SAMPLED_PER_SHARD", 2)
    cluster = [bits << shift for bits in (1, 3) for shift in range(8, 62)]
    points = np.unique(
        np.array([*cluster, *(n | 1 for n in cluster[10::40])], np.uint64)
    )
    fingerprints = create_df(
        spark, [(n,) for n in points.tolist()], "fingerprint bigint"
    )
    assert_same_rows(
        near_pairs(fingerprints).select("a", "b"), all_near_pairs(points, 3).tolist()
    )


def test_groups_match_brute_force(spark, as_if_large):
    rows = [
        (n, random_text(n % 4, 400) + " " + random_text(n, n % 9)) for n in range(80)
    ]
    rows += [
        (100, "One"),
        (101, "oNE"),
        (102, "one two"),
        (103, "one\ttwo\n"),
        *edge_case_rows(),
    ]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    edges = all_near_pairs(np.array(list(set(fingerprints)), np.uint64), 3).tolist()
    assert edges
    components = components_of(fingerprints, edges)
    ids_by_component = {root: [] for root in components.values()}
    for row, fp in zip(rows, fingerprints):
        ids_by_component[components[fp]] += [] if row[0] is None else [row[0]]
    expected = [
        (r[0], fp, min(ids_by_component[components[fp]], default=None))
        for r, fp in zip(rows, fingerprints)
    ]
    actual = near_duplicates(documents(spark, rows)).collect()
    assert_same_rows(
        [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual], expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs = documents(
        spark,
        [
            (1, random_text(1, 50)),
            (2, random_text(1, 50)),
            (900, ""),
            *edge_case_rows(),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [1, 900, None, 903, 904, 904, -905, 2**62]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected]
    )


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
