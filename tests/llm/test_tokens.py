"""Test encoding, grammar compression, shards and attribution against the reference tokenizer."""

import os
import random
import weakref
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path
from threading import Event

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, normalizers, processors

from tallyhouse.llm.arrays import Texts
from tallyhouse.llm.grammar import compress
from tallyhouse.llm.token_counts import ATTRIBUTION_RULES, count_by_field, count_by_line
from tallyhouse.llm.token_shards import TokenShards, write_token_shards
from tallyhouse.llm.tokenizing import (
    Encoder,
    encoder_for,
    read_vocabulary,
    encoder_cache,
)
from tests.llm.corpora import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, create_df

TEXT_FRAGMENTS = [
    *"    \n\n\t\r\x00\x1c.,!'é漢😀  　\u0085",
    *"a s the 's 'll 42 ... internationalisation <|endoftext|>".split(),
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


def test_cached_encoding_matches_full_text_encoding(encode):
    rng = random.Random(5)
    encoder = Encoder(read_vocabulary())
    for max_fragments in [0, *[30] * 300]:
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))
            for _ in range(10)
        ]
        ids, offsets, _ = encoder.encode(Texts.of(pa.array(texts)))
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
            encode(t).ids for t in texts
        ]


def test_encoder_cache_reuses_encoder_and_evicts_when_idle(monkeypatch):
    freed = Event()
    with encoder_cache(read_vocabulary()) as first:
        weakref.finalize(first, freed.set)
    monkeypatch.setattr(encoder_cache, "idle_seconds", 0.01)
    with encoder_cache(read_vocabulary()) as second:
        assert second is first
    del first, second
    assert freed.wait(timeout=10)


def test_rejects_tokenizer_with_dropout(tmp_path):
    tokenizer = Tokenizer.from_str(read_vocabulary())
    tokenizer.model.dropout = 0.1
    tokenizer.save(str(tmp_path / "random.json"))
    with pytest.raises(ValueError, match="has dropout"):
        read_vocabulary(str(tmp_path / "random.json"))


def test_encoder_disables_truncation_and_padding(encode):
    tokenizer = Tokenizer.from_str(read_vocabulary())
    texts = [random_text(1, 50), "a"]
    tokenizer.enable_truncation(10)
    tokenizer.enable_padding()
    ids, offsets, _ = encoder_for(tokenizer.to_str()).encode(Texts.of(pa.array(texts)))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        encode(t).ids for t in texts
    ]


def test_zero_width_token_spans_one_character_of_source_text():
    tokenizer = Tokenizer.from_str(read_vocabulary())
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=True)
    tokens = encoder_for(tokenizer.to_str()).encode(Texts.of(pa.array(["A ", "", "b"])))
    assert list(zip(*tokens.spans())) == [(0, 1), (1, 2), (2, 3)]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([0, 1, 70_000]), min_size=1, max_size=300), st.data())
def test_grammar_decodes_arbitrary_ranges(ids, data):
    grammar = compress(np.array(ids), min_uses=2)
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    assert grammar.decode(0, len(ids)).tolist() == ids
    assert grammar.decode(start, end).tolist() == ids[start:end]


def test_compress_nests_rules_until_no_frequent_pairs_remain():
    passage = np.random.default_rng(6).integers(0, 50, 1000)
    grammar = compress(np.concatenate([np.tile(passage, 20), np.zeros(5000, int)]))
    assert len(grammar.sequence) < 40 and grammar.rule_lengths.max() >= 1000
    assert max(Counter(pairwise(grammar.sequence.tolist())).values()) < 10


def test_shards_round_trip_with_sequential_and_random_access(
    spark, as_if_large, tmp_path, encode
):
    rows = [(n * 7 % 101, random_text(n, n)) for n in range(100)] + edge_case_rows()
    write_token_shards(
        documents(spark, rows), str(tmp_path), end_id=2, shard_bytes=2000
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    encoded = [np.array([*encode(row[1]).ids, 2], "<u4") for row in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (r[0], start, len(ids), ids.tobytes())
        for r, start, ids in zip(rows, starts, encoded)
    ]
    shards = TokenShards(spark, str(tmp_path))
    assert_same_rows(shards.documents(), expected)

    chunks = sorted(shards.between(1234, 5678).collect())
    assert len(chunks) > 1 and chunks[0].start == 1234
    assert (
        b"".join(row.ids for row in chunks)
        == np.concatenate(encoded)[1234:5678].tobytes()
    )


def test_handles_empty_input_and_rejects_existing_output_path(spark, tmp_path):
    assert (
        write_token_shards(documents(spark, []), str(tmp_path), 2).documents().collect()
        == []
    )
    assert count_by_line(documents(spark, [])).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(documents(spark, [(1, "a")]), str(tmp_path), 2)


def reference_token_attribution(encoding, sections, rule):
    """Return (number, start, end, tokens, boundary-crossing tokens, total tokens) per section."""
    spans = list(pairwise(accumulate(map(len, sections), initial=0)))
    token_counts = Counter()
    crossing_counts = Counter()
    for start, end in encoding.offsets:
        overlaps = {n: min(end, b) - max(start, a) for n, (a, b) in enumerate(spans)}
        matches = [n for n, overlap in overlaps.items() if overlap > 0]
        token_counts[
            dict(
                zip(
                    ATTRIBUTION_RULES,
                    [max(matches, key=overlaps.get), matches[0], matches[-1]],
                )
            )[rule]
        ] += 1
        crossing_counts.update(matches if len(matches) > 1 else [])
    return [
        (n + 1, *span, token_counts[n], crossing_counts[n], len(encoding))
        for n, span in enumerate(spans)
    ]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_count_by_field_matches_tokenizer_offsets(spark, encode, rule):
    rng = random.Random(7)
    rows = [
        (n, *("".join(rng.choices(TEXT_FRAGMENTS, k=n % 4)) for _ in range(3)))
        for n in range(200)
    ]
    rows += [
        (200, "in", "ternation", "al"),
        (201, "th", None, "e"),
        (None, None, None, None),
    ]
    expected = []
    for doc_id, *fields in rows:
        fields = [field or "" for field in fields]
        expected += [
            (doc_id, *row)
            for row in reference_token_attribution(
                encode("".join(fields)), fields, rule
            )
        ]
    df = create_df(
        spark, rows, "doc_id bigint, title string, text string, sections string"
    )
    counts_df = count_by_field(
        df, ["title", "text", "sections"], separator="", rule=rule
    )
    assert_same_rows(counts_df.drop("section"), expected)


def test_supports_tokenizer_that_lowercases_and_drops_whitespace(spark, tmp_path):
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer = Tokenizer.from_file(path)
    rows = [
        (n, random_text(n, n).upper(), f"{random_text(-n, 3)} 漢😀\n")
        for n in range(30)
    ]
    rows += [(30, "Inter", "national  news"), (31, None, None), (32, " ", "\n")]
    df = create_df(spark, rows, "doc_id bigint, title string, text string")
    expected_counts, expected_ids = [], []
    for doc_id, *fields in rows:
        fields = [field or "" for field in fields]
        full_encoding, text_encoding = tokenizer.encode_batch(
            ["".join(fields), fields[1]], add_special_tokens=False
        )
        expected_counts += [
            (doc_id, *row)
            for row in reference_token_attribution(
                full_encoding, fields, ATTRIBUTION_RULES[0]
            )
        ]
        expected_ids.append(
            (doc_id, np.array([*text_encoding.ids, 2], "<u4").tobytes())
        )
    counts_df = count_by_field(df, ["title", "text"], separator="", tokenizer_path=path)
    assert_same_rows(counts_df.drop("section"), expected_counts)
    shards = write_token_shards(df, str(tmp_path), end_id=2, tokenizer_path=path)
    assert_same_rows(shards.documents().select("doc_id", "ids"), expected_ids)


def test_count_by_line_handles_edge_cases(spark, encode):
    rows = [(1, "one\n\n\ntwo\n"), (2, "\n"), (3, "a\n\n"), *edge_case_rows()]
    expected = []
    for doc_id, text, *_ in rows:
        lines = (text or "").splitlines(keepends=True) or [""]
        expected += [
            (doc_id, *row)
            for row in reference_token_attribution(
                encode(text), lines, ATTRIBUTION_RULES[0]
            )
        ]
    assert_same_rows(count_by_line(documents(spark, rows)).drop("section"), expected)
