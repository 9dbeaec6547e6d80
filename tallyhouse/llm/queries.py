"""Corpus queries over a folder containing `documents`, `labels` and `benchmark` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from tallyhouse.llm import recipe
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.decontamination import with_contamination
from tallyhouse.llm.exact_dedup import exact_duplicates
from tallyhouse.llm.personal_data import FORMATS, find_personal_data
from tallyhouse.llm.recipe import read
from tallyhouse.llm.repeated_passages import remove_repeats
from tallyhouse.llm.simhash import near_duplicates
from tallyhouse.llm.token_counts import count_by_line


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = read(spark, folder, "documents")
    model = recipe.quality_model(docs, read(spark, folder, "labels"))
    return _select_predictions(model.score(docs), "quality")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the weighted source mix."""
    return recipe.build_source_mix(read(spark, folder, "documents")).report()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read(spark, folder, "documents")
    model = recipe.toxicity_model(docs, read(spark, folder, "labels"))
    return _select_predictions(model.score(docs), "toxic")


def token_shards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all token IDs to compressed shards and return each document's offset and checksum."""
    return recipe.write_and_summarize_tokens(read(spark, folder, "documents"), output)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that fall within passages matching benchmark items."""
    annotated = with_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(col("item_ids")).alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing all 200-byte substrings that occur more than once."""
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        _count(col("removed")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and which member is kept."""
    return exact_duplicates(read(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups = near_duplicates(read(spark, folder, "documents"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII (emails, addresses, card and phone numbers) per document, by format or context."""
    format_matches = F.filter("spans", lambda span: ~span["is_learned"])

    def count_matches(kind: str) -> Column:
        return _count(
            F.filter(format_matches, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    return find_personal_data(read(spark, folder, "documents")).select(
        "doc_id",
        *map(count_matches, FORMATS),
        sha2(_format_spans(format_matches), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens on each line of each document."""
    return count_by_line(read(spark, folder, "documents"))


def _select_predictions(scored: DataFrame, label: str) -> DataFrame:
    predicted = (col("score") >= recipe.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", recipe.is_held_out(label).alias("held_out"), "score", predicted
    )


def _count(items: Column) -> Column:
    return size(items).cast("bigint")


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")
