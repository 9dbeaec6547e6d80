"""Compact document keys and join helpers, so intermediate results need not include the text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tallyhouse.functions.conditions import all_of
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.session import settings
from tallyhouse.sources.scratch import materialize

# `version` is a hash of the text. It distinguishes different texts that share a `doc_id`.
KEY = ("doc_id", "version")
KEY_SCHEMA = "doc_id bigint, version bigint"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def key_columns() -> list[Column]:
    """Return expressions that compute the `KEY` columns from a documents table."""
    return [col("doc_id").cast("bigint"), xxhash64(text_or_empty()).alias("version")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's key and `text`, replacing null text with an empty string."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def temp_column_name(docs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `docs`."""
    return "_" * (max(map(len, docs.columns)) + 1)


def left_join_by_key(
    docs: DataFrame, results: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Left join `docs` to materialized `results` on the document key and any `extra_keys`."""
    new_cols = [name for name in results.columns if name not in (*KEY, *extra_keys)]
    doc_cols = [
        name.replace("`", "``") for name in docs.columns if name.lower() not in new_cols
    ]
    return _join_by_key(docs, results, "left", extra_keys).select(
        *(f"document.`{name}`" for name in doc_cols),
        *(f"finding.{name}" for name in new_cols),
    )


def deduplicate_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document per key in the materialized `keys` table, with columns unchanged.

    The `rows` column of `keys` holds each key's row count, so unique keys can skip deduplication.
    """
    is_duplicate = col("rows") > 1
    unique_docs = _join_by_key(
        docs, keys.filter(~is_duplicate).select(*KEY), "left_semi"
    )
    if keys.filter(is_duplicate).isEmpty():
        return unique_docs
    duplicates = _join_by_key(docs, keys.filter(is_duplicate).select(*KEY), "left_semi")
    key_col = temp_column_name(docs)
    duplicates = duplicates.withColumn(key_col, struct(*key_columns())).dropDuplicates(
        [key_col]
    )
    return unique_docs.union(duplicates.drop(key_col))


def semi_join_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep documents whose key is in the materialized `keys` table, with columns unchanged."""
    return _join_by_key(docs, keys.select(*KEY), "left_semi")


def anti_join_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep documents whose key is not in the materialized `keys` table, with columns unchanged."""
    return _join_by_key(docs, keys.select(*KEY), "left_anti")


def materialize_corpus(
    df: DataFrame, partition_by: Sequence[str] = (), **parquet_options: str
) -> DataFrame:
    """Materialize a corpus-sized table, zstd-compressed by default, and clean up shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with settings(df.sparkSession, cleanup_conf):
        return materialize(
            df, partition_by, **{"compression": "zstd", **parquet_options}
        )


def _join_by_key(
    docs: DataFrame, results: DataFrame, how: str, extra_keys: Sequence[str] = ()
) -> DataFrame:
    # Hash before the join so the text is not shuffled unless it is needed downstream.
    version_col = f"{temp_column_name(docs)}version"
    hashed_docs = docs.withColumn(version_col, xxhash64(text_or_empty())).alias(
        "document"
    )
    hashes_match = col(f"document.{version_col}") == col("finding.version")
    keys_match = all_of(
        col(f"document.{name}").eqNullSafe(col(f"finding.{name}"))
        for name in ("doc_id", *extra_keys)
    )
    results = broadcast_if_small(results).alias("finding")
    return hashed_docs.join(results, keys_match & hashes_match, how).drop(version_col)
