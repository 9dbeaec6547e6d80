"""Bounded sampling of labelled documents for classifier training."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from tallyhouse.llm.corpus import KEY, select_keyed_texts


class Examples(NamedTuple):
    """Full texts and their boolean labels, which are true for label 1."""

    texts: pa.Array
    labels: np.ndarray


def assign_fold(n_folds: int) -> Column:
    """Assign each `doc_id` a deterministic fold: the CRC-32 of its decimal string, modulo `n_folds`."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 32 << 20,
) -> Examples:
    """Return a reproducible random sample of at most `max_rows` documents and `max_bytes` of text.

    `labels` has `doc_id` and a `label` of 0 or 1. Null labels and null ids are ignored, conflicting
    labels resolve to 1, and rows are deduplicated.
    """
    labels = (
        labels.groupBy("doc_id")
        .agg((F.max("label").cast("int") > 0).alias("label"))
        .dropna()
    )
    texts = select_keyed_texts(docs)
    sort_keys = [xxhash64(*KEY), *KEY]
    sampled_keys = (
        texts.select(*KEY, octet_length("text").alias("bytes"))
        .filter(col("bytes") <= max_bytes)
        .distinct()
        .join(labels, "doc_id")
        .orderBy(sort_keys)
        .limit(max_rows)
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy(*sort_keys)))
        .filter(col("bytes") <= max_bytes)
    )
    sample = texts.join(broadcast(sampled_keys), list(KEY)).distinct().toArrow()
    sample = sample.sort_by([("version", "ascending"), ("doc_id", "ascending")])
    return Examples(sample["text"].combine_chunks(), sample["label"].to_numpy())
