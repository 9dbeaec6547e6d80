"""Tests for phrase search and contamination counts against a brute-force word scan."""

import random
import re

from tallyhouse.llm.decontamination import (
    find_benchmark_matches,
    with_contamination,
    decontaminate,
)
from tallyhouse.llm.phrase_index import PhraseIndex
from tests.llm.corpora import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, create_df

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower()
    )


def brute_force(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, text, *_ in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions)


def test_contamination_counts_match_brute_force(spark, as_if_large):
    rng = random.Random(3)

    def make_repetitive_text(num_words):
        return " ".join(rng.choices(["to", "Be,"], k=num_words))

    items = [(n, make_repetitive_text(14)) for n in range(8, 13)]
    items += [
        (20, random_text(901, 12)),
        (20, random_text(901, 12)),
        (21, random_text(902, 10)),
        (22, "ÄÖ İstanbul"),
    ]
    items += [
        (23, None),
        (24, "?!"),
        (25, "äö"),
        (None, random_text(900, 11)),
        (26, random_text(904, 30)),
    ]
    rows = [(n, make_repetitive_text(n)) for n in range(60)] + [
        (70, random_text(902, 9)),
        *edge_case_rows(),
    ]
    result_df = with_contamination(
        documents(spark, rows), create_df(spark, items, ITEM_SCHEMA)
    )
    columns = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]
    assert_same_rows(result_df.select(columns), list(brute_force(rows, items)))


def test_proximity_search_allows_inserted_and_transposed_words(spark):
    texts = [
        "a b rare c d",
        "a b rare x c d",
        "b a rare c d",
        "a b rare x x c d",
        "a b c d",
    ]
    index = PhraseIndex.build(documents(spark, list(enumerate(texts))))
    phrases = create_df(
        spark, [(1, "a b rare c d".split())], "phrase_id bigint, terms array<string>"
    )
    assert_same_rows(index.search(phrases).select("doc_id", "start"), [(0, 0)])
    assert_same_rows(index.search(phrases, slop=1).select("doc_id"), [(0,), (1,), (2,)])


def test_locates_matches_and_drops_only_contaminated_documents(spark):
    docs = documents(
        spark, [(1, "So: red FOX, red fox"), (1, "a red hen"), (None, "red-fox")]
    )
    items = create_df(spark, [(7, "Red fox")], ITEM_SCHEMA)
    matches = find_benchmark_matches(docs, items).drop("version")
    assert_same_rows(matches, [(1, 7, 1, 2), (1, 7, 3, 2), (None, 7, 0, 2)])
    assert_same_rows(decontaminate(docs, items), docs.filter("text = 'a red hen'"))


def test_saved_index_is_reusable_across_benchmarks(spark, tmp_path):
    docs = documents(spark, [(1, "a red fox"), (2, "a red hen")])
    folder = f"{tmp_path}/postings"
    PhraseIndex.build(docs).postings.write.partitionBy("shard").parquet(folder)
    index = PhraseIndex(spark.read.parquet(folder))
    for item, expected_id in (("red fox", 2), ("red hen", 1)):
        clean_df = decontaminate(
            docs, create_df(spark, [(7, item)], ITEM_SCHEMA), index=index
        )
        assert_same_rows(clean_df.select("doc_id"), [(expected_id,)])


def test_empty_inputs(spark):
    assert (
        with_contamination(
            documents(spark, []), create_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        decontaminate(
            documents(spark, [(1, "a")]), create_df(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
