"""Training corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the source table directory.
All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import recipe
from tallyhouse.llm.corpus import materialize_corpus
from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.sources.scratch import release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table."""
    model = recipe.toxicity_model(docs, recipe.read(spark, sf_dir, "labels"))
    return model.drop_toxic(docs, recipe.THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any item in the `benchmark` table."""
    return decontaminate(docs, recipe.read(spark, sf_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share."""
    return recipe.build_source_mix(docs).documents()


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token ids and return a manifest with each document's location and checksum."""
    return recipe.write_and_summarize_tokens(docs, output)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet.

    Token shards are written to `<output>/token_shards`. If `output` is not set, they are kept
    only for the lifetime of the Spark application.
    """
    *preprocessing_stages, (_, encode) = STAGES
    docs = recipe.read(spark, sf_dir, "documents")
    to_release = []
    for _, stage in preprocessing_stages:
        docs = materialize_corpus(stage(spark, docs, sf_dir))
        release(*to_release)
        to_release = [docs]
    manifest_df = encode(spark, docs, sf_dir, output)
    release(*to_release)
    return manifest_df
