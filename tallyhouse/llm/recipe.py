"""Settings and source tables shared by the corpus queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyhouse.llm.mixing import CorpusMix, cyclic_weights
from tallyhouse.llm.quality import QualityModel
from tallyhouse.llm.token_shards import write_token_shards
from tallyhouse.llm.toxicity import ToxicityModel
from tallyhouse.llm.training import Examples, assign_fold, sample_labelled_examples
from tallyhouse.sources.scratch import scratch_path

# Documents scoring at or above this threshold are classified as positive.
THRESHOLD = 0.3
END_ID = 2

# Maps each label to (number of folds, fold held out from training).
_HOLDOUT_FOLDS = {"quality": (5, 0), "toxic": (4, 2)}


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels` or `benchmark`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out(label: str) -> Column:
    """Return whether `doc_id` is in the label's holdout fold. Null IDs are never held out."""
    num_folds, holdout_fold = _HOLDOUT_FOLDS[label]
    return assign_fold(num_folds).eqNullSafe(holdout_fold)


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality classifier on up to 5,000 documents and 16 MiB, excluding the holdout."""
    return QualityModel.fit(
        _sample_training_examples(docs, labels, "quality", 5_000, 16 << 20)
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity classifier on up to 10,000 documents and 32 MiB, excluding the holdout."""
    return ToxicityModel.fit(
        _sample_training_examples(docs, labels, "toxic", 10_000, 32 << 20)
    )


def build_source_mix(docs: DataFrame) -> CorpusMix:
    """Build a mix of 1.5x the corpus in at most two epochs, cycling source weights 3, 1, 2."""
    return CorpusMix(docs, cyclic_weights(docs, (3, 1, 2)), budget=1.5, max_epochs=2)


def write_and_summarize_tokens(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Write `<output>/token_shards`, and give each document's place and checksum as read back."""
    folder = f"{output or scratch_path(docs.sparkSession)}/token_shards"
    stored_docs = write_token_shards(docs, folder, END_ID).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_bytes: int
) -> Examples:
    train_labels = labels.filter(~is_held_out(label)).select(
        "doc_id", col(label).alias("label")
    )
    return sample_labelled_examples(docs, train_labels, max_rows, max_bytes)
