"""End-to-end tests for the corpus queries and pipeline, reading source tables from disk."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import queries, recipe
from tallyhouse.llm.__main__ import main
from tallyhouse.llm.corpus import materialize_corpus
from tallyhouse.llm.definitions import load_sql_definition
from tallyhouse.llm.token_shards import TokenShards
from tallyhouse.llm.tokenizing import read_vocabulary
from tests.failures import losing_shuffles
from tests.llm.corpora import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, create_df, sql


def write_corpus(spark, folder, rows, labels=(), items=()):
    tables = {
        "documents": documents(spark, rows),
        "labels": create_df(spark, labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": create_df(spark, items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.benchmark_contamination]
)
def test_query_matches_sql_definition(spark, sample_folder, query):
    actual = query(spark, sample_folder).toArrow()
    expected = sql(sample_folder, load_sql_definition(query.__name__))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_personal_data_spans_are_sorted_by_kind_then_offset(spark, tmp_path):
    # The addresses are synthetic test data.
    folder = write_corpus(spark, tmp_path, [(1, "é 10.0.0.1 a@b.org c@d.org")])
    (row,) = queries.personal_data(spark, folder).drop("base_sha256").collect()
    assert tuple(row) == (1, 2, 1, 0, 0, "email:11:18,email:19:26,ip:2:10")


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        queries.near_copies,
        queries.source_mix,
        queries.token_shards,
    ],
)
def test_query_recovers_from_lost_shuffle_output(spark, as_if_large, tmp_path, query):
    rows = [(n, random_text(n % 70, 40), "abc"[n % 3]) for n in range(100)]
    folder = write_corpus(spark, tmp_path, rows + edge_case_rows()[:-1])
    with losing_shuffles(spark):
        actual = query(spark, folder).toArrow()
    assert_same_rows(actual, query(spark, folder))


def test_cli_lists_queries_and_writes_results(spark, tmp_path, capsys):
    folder = write_corpus(spark, tmp_path, [(1, "a\nb"), (2, "c")])
    main(["list"])
    assert "near_copies" in capsys.readouterr().out
    main(
        [
            "run",
            "line_token_counts",
            "token_shards",
            "--input",
            folder,
            "--output",
            folder,
        ]
    )
    assert spark.read.parquet(f"{folder}/line_token_counts").count() == 3
    assert TokenShards(spark, f"{folder}/token_shards").documents().count() == 2


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # The insults are synthetic test data.
    rows = [
        (n, random_text(n, 60) + " you idiot" * (n % 5 == 0), "ab"[n % 2])
        for n in range(100)
    ]
    rows += [(101, random_text(1, 60).replace(" ", "\n"), "a"), *edge_case_rows()]
    labels = [(n, 1, int(n % 5 == 0)) for n in range(80)]
    folder = write_corpus(
        spark,
        tmp_path,
        rows,
        labels,
        [(1, random_text(2, 12)), (2, random_text(902, 15))],
    )

    docs = source_df = recipe.read(spark, folder, "documents")
    *filters, (_, mix), (_, encode) = corpus_pipeline.STAGES
    for (_, stage), expected_removed_ids in zip(
        filters, [range(0, 100, 5), [101, 901, 902, None, 903], [2, 904]]
    ):
        previous_df = docs
        docs = materialize_corpus(stage(spark, docs, folder))
        assert docs.dtypes == source_df.dtypes
        removed_df = previous_df.select("doc_id").exceptAll(docs.select("doc_id"))
        assert_same_rows(removed_df, [(doc_id,) for doc_id in expected_removed_ids])

    mixed_df = materialize_corpus(mix(spark, docs, folder))
    tokenizer = Tokenizer.from_str(read_vocabulary())
    assert (
        mixed_df.dtypes == source_df.dtypes
        and docs.count() < mixed_df.count() < 2 * docs.count()
    )
    expected = [
        (row.doc_id, zlib.crc32(np.array([*tokenizer.encode(row.text).ids, 2], "<u4")))
        for row in mixed_df.collect()
    ]
    assert_same_rows(
        encode(spark, mixed_df, folder).select("doc_id", "ids_crc32"), expected
    )


@pytest.mark.parametrize(
    "rows, stored", [([], 0), ([(1, "a b", "x"), (2, "c d", "y")], 3)]
)
def test_pipeline_writes_token_shards_to_output(spark, tmp_path, rows, stored):
    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows), str(tmp_path)
    )
    shards = TokenShards(spark, f"{tmp_path}/token_shards")
    assert result_df.count() == shards.documents().count() == stored
