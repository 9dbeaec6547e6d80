"""Tests that substring deduplication removes exactly the repeated bytes, regardless of batching."""

import random
import re
from collections import Counter

import pytest

from tallyhouse.llm.corpus import materialize_corpus
from tallyhouse.llm.repeated_passages import RepeatTracker, remove_repeats
from tallyhouse.llm.suffix_index import SuffixIndex, extract_anchors
from tests.llm.corpora import documents, edge_case_rows, random_text
from tests.support import assert_same_rows


def brute_force(rows, min_bytes):
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[n : n + min_bytes]
        for text in texts
        for n in range(len(text) - min_bytes + 1)
    )
    for row, text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for n in range(len(text) - min_bytes + 1):
            if window_counts[text[n : n + min_bytes]] > 1:
                repeat_mask[n : n + min_bytes] = b"x" * min_bytes
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        yield row[0], spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def assert_equals_brute_force(spark, rows, min_bytes, **options):
    assert_repeats_removed(
        remove_repeats(documents(spark, rows), min_bytes, **options), rows, min_bytes
    )


def assert_repeats_removed(result_df, rows, min_bytes):
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_df.collect()
    ]
    assert_same_rows(actual, list(brute_force(rows, min_bytes)))


def make_passage_excerpts():
    rng = random.Random(2)
    passage = random_text(0, 150)
    rows = []
    for n in range(1, 70):
        start = rng.randrange(len(passage))
        excerpt = passage[start : start + rng.randint(40, 110)]
        rows.append(
            (
                n,
                random_text(n, rng.randint(0, 9))
                + excerpt
                + random_text(-n % 7 + 100, 3),
            )
        )
    return rows


def test_boundaries_overlaps_and_edge_case_rows(spark):
    letters = "".join(random.Random(1).choices("abcdefgh", k=1000))
    texts = [
        f"1{letters[:200]}2",
        f"3{letters[:200]}4",
        f"5{letters[200:399]}6",
        f"7{letters[200:399]}8",
        f"{letters[400:650]}|{letters[400:650]}",
        letters[700:850],
        letters[850:],
        letters[700:],
        "z" * 200,
        "y" * 201,
        "ab" * 3000,
        f"é{random_text(1, 60)}ü",
        f"ĩ{random_text(1, 60)}ö",
        random_text(904, 90_000)[300_000:301_000],
    ]
    assert_equals_brute_force(spark, [*enumerate(texts), *edge_case_rows()], 200)


@pytest.mark.parametrize(("batches", "crowd_size"), [(1, 1000), (5, 3)])
def test_removes_excerpts_of_widely_repeated_passage(
    spark, as_if_large, batches, crowd_size
):
    rows = make_passage_excerpts()
    assert_equals_brute_force(spark, rows, 64, batches=batches, crowd_size=crowd_size)


def test_index_levels_merge_geometrically_and_still_match_oldest_batch(spark):
    index = SuffixIndex()
    level_sizes = []
    duplicate_ids = []
    for doc_id, seed in enumerate([0, 1, 2, 3, 0]):
        matches = index.add(
            materialize_corpus(
                extract_anchors(
                    documents(spark, [(doc_id, random_text(seed, 80))], 1), 200
                )
            )
        )
        level_sizes.append(index.level_sizes)
        duplicate_ids.append(
            {row.doc_id for row in matches.filter("is_copy").collect()}
        )
    index.close()
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert duplicate_ids == [set(), set(), set(), set(), {0, 4}]


def test_incremental_add_is_idempotent_and_recovers_from_failure(
    spark, tmp_path, stop_at_write
):
    rows = make_passage_excerpts()
    edge_cases = edge_case_rows()[:-1]
    folder = str(tmp_path)
    corpus_rows = []
    for batch_id, batch in enumerate(
        [rows[:40] + edge_cases[::2], [], rows[40:] + edge_cases[1::2]]
    ):
        corpus_rows += batch
        args = batch_id, documents(spark, batch), documents(spark, corpus_rows)
        if batch_id == 2:
            stop_at_write(2, stored=True)
            with pytest.raises(OSError, match="stopped"):
                RepeatTracker(spark, folder, 64).add(*args)
        for _ in range(2):
            RepeatTracker(spark, folder, 64).add(*args)
    tracker = RepeatTracker(spark, folder, 64)
    assert_repeats_removed(
        tracker.remove_repeats(documents(spark, corpus_rows)), corpus_rows, 64
    )


def test_tracker_starts_empty_and_rejects_out_of_order_batch(spark, tmp_path):
    tracker = RepeatTracker(spark, str(tmp_path))
    empty_df = documents(spark, [])
    assert tracker.spans().collect() == []
    with pytest.raises(ValueError, match="batch 0 must be added"):
        tracker.add(1, empty_df, empty_df)


def test_empty_input(spark):
    assert remove_repeats(documents(spark, []), batches=2).collect() == []
