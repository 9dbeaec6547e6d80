"""Tests for Golomb coding and fingerprint-based exact deduplication."""

from functools import partial
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import exact_dedup, golomb
from tallyhouse.llm.exact_dedup import (
    _screen_candidates,
    drop_exact_duplicates,
    exact_duplicates,
)
from tallyhouse.sources.files import TemporaryFolder
from tests.llm.corpora import documents, edge_case_rows, random_text
from tests.support import assert_same_rows


@pytest.fixture(params=["file", "viewfs"])
def any_shared_folder(request, spark, tmp_path_factory, monkeypatch):
    """Parametrize over a PyArrow-readable checkpoint directory and one only Spark can read."""
    folder = tmp_path_factory.mktemp("shared")
    mount_key = f"fs.viewfs.mounttable.{folder.name}.link./shared"
    spark._jsc.hadoopConfiguration().set(mount_key, folder.as_uri())
    uris = {"file": folder.as_uri(), "viewfs": f"viewfs://{folder.name}/shared"}
    make_scratch_folder = partial(TemporaryFolder, parent=uris[request.param])
    monkeypatch.setattr(exact_dedup, "scratch_folder", make_scratch_folder)


@given(st.lists(st.integers(0, 2**50) | st.integers(0, 9)))
def test_golomb_encoding_round_trips(values):
    encoded = golomb.encode(np.array(sorted(values), np.int64))
    assert golomb.decode(encoded, len(values)).tolist() == sorted(values)


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 12, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 12 + 1.7


@pytest.mark.usefixtures("any_shared_folder")
@pytest.mark.parametrize("spare_bits", [0, 10])
def test_groups_match_brute_force_despite_fingerprint_collisions(
    spark, as_if_large, spare_bits
):
    rows = [
        (n, "Same TEXT" if n % 3 == 0 else random_text(n // 2, 5)) for n in range(200)
    ]
    rows += [
        (300, "same text"),
        (301, "É"),
        (302, "é"),
        (303, "same text "),
        *edge_case_rows(),
    ]
    ids_by_text = {}
    for doc_id, text, *_ in rows:
        ids_by_text.setdefault((text or "").encode().lower(), []).append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = sha256(text).hexdigest()
        expected += [
            (member_id, ids[0], len(ids), n == 0, digest)
            for n, member_id in enumerate(ids)
        ]
    assert_same_rows(exact_duplicates(documents(spark, rows), spare_bits), expected)


def test_screening_retains_text_only_for_duplicate_candidates(spark, any_shared_folder):
    docs = documents(spark, [(n, random_text(n % 490, 8)) for n in range(500)])
    screened_df = _screen_candidates(docs.select("doc_id", "text"), spare_bits=10)
    assert 20 <= screened_df.dropna(subset="suspect").count() <= 24


def test_deduplication_keeps_one_unchanged_row_per_text(spark):
    duplicates = [
        (1, "same", "a"),
        (None, "Same", None),
        (3, "twice", "a"),
        (4, "", "a"),
    ]
    expected = [
        (2, "SAME", "b"),
        (3, "twice", "a"),
        (3, "other", None),
        (5, None, "b"),
        (None, "x"),
    ]
    assert_same_rows(
        drop_exact_duplicates(documents(spark, duplicates + expected)),
        documents(spark, expected),
    )


def test_empty_input(spark, any_shared_folder):
    assert exact_duplicates(documents(spark, [])).collect() == []
