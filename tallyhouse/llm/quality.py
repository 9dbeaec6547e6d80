"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into a learned embedding table. A document's
embeddings are averaged, and a softmax layer predicts the probability that it is high quality.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    Texts,
    byte_lookup_table,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from tallyhouse.llm.training import Examples
from tallyhouse.llm.workers import CHUNK_BYTES, text_chunks, with_score

_IS_VISIBLE = ~byte_lookup_table(b" \t\n\v\f\r")
_LONGEST_NGRAM = 4
# Each word produces many character n-grams, so upweight words to keep n-grams from dominating.
_WORD_WEIGHT = 8
# Averaging makes embedding gradients tiny, so the output layer uses a scaled-down learning rate.
_OUTPUT_RATE = 1e-3
_NEGLIGIBLE_ERROR = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """A classifier with one `embeddings` row per hash bucket and one `output` column per class."""

    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Examples,
        bucket_bits: int = 18,
        dimensions: int = 8,
        steps: int = 40_000,
        learning_rate: float = 20.0,
        seed: int = 0,
    ) -> "QualityModel":
        """Train with SGD, one document per step, decaying the learning rate linearly to zero.

        Runs for at most `steps` steps and 100 epochs. With no examples, scores are close to 0.5.
        """
        rng = np.random.default_rng(seed)
        shape = (1 << bucket_bits, dimensions)
        model = cls(
            rng.uniform(-0.01, 0.01, shape).astype(np.float32),
            rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32),
        )
        bags = [
            bag
            for texts in text_chunks(examples.texts)
            for bag in _build_feature_bags(texts, bucket_bits)
        ]
        steps = min(steps, 100 * len(bags))
        for step, example_idx in enumerate(rng.permutation(steps) % max(len(bags), 1)):
            rate = learning_rate * (1 - step / steps)
            model._learn(*bags[example_idx], examples.labels[example_idx], rate)
        return model

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Texts must be non-null."""
        # Both layers are linear, so each bucket's contribution to the binary logit is precomputed.
        logits = self._logits
        totals = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        for doc_idx, buckets, weight in _extract_features(
            texts, len(logits).bit_length() - 1
        ):
            totals += weight * np.bincount(doc_idx, logits.take(buckets), len(texts))
            counts += weight * np.diff(
                np.searchsorted(doc_idx, np.arange(len(texts) + 1))
            )
        has_words = pc.match_substring_regex(texts, r"\S").to_numpy(
            zero_copy_only=False
        )
        return has_words * (0.5 + 0.5 * np.tanh(totals / counts / 2))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` from 0 to 1. A null, empty or blank text scores 0."""
        return with_score(docs, self.predict)

    @cached_property
    def _logits(self) -> np.ndarray:
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0])

    def _learn(
        self, buckets: np.ndarray, weights: np.ndarray, label: bool, rate: float
    ) -> None:
        """Take one gradient step on a single document's cross-entropy loss."""
        vectors = self.embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        logits = hidden @ self.output
        error = np.exp(logits - np.logaddexp(*logits))
        error[int(label)] -= 1
        if abs(error[0]) > _NEGLIGIBLE_ERROR:
            self.embeddings[buckets] = vectors - np.outer(
                weights, rate * self.output @ error
            )
            self.output[:] -= _OUTPUT_RATE * rate * np.outer(hidden, error)


def _extract_features(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield blocks of features as (text indices, hash buckets, shared weight)."""
    flat_texts = Texts.of(texts)
    for blocks, weight in (
        (_extract_word_features(flat_texts), _WORD_WEIGHT),
        (_extract_character_features(flat_texts), 1),
    ):
        for doc_idx, hashes in blocks:
            yield doc_idx, ((hashes * GOLDEN_RATIO_64) >> (64 - bucket_bits)).view(
                np.int64
            ), weight


def _extract_word_features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hashes) for end-of-text markers, words and word bigrams."""
    num_texts = len(texts.offsets) - 1
    yield np.arange(num_texts), np.ones(num_texts, np.uint64)
    starts, ends = texts.runs(_IS_VISIBLE.take(texts.data))
    doc_idx = texts.text_at(starts)
    word_hashes = texts.span_hashes(starts, ends)
    yield doc_idx, word_hashes
    # A bigram's hash is the difference of its word hashes, so all repeated-word bigrams share one.
    same_doc = doc_idx[1:] == doc_idx[:-1]
    yield doc_idx[1:][same_doc], np.diff(word_hashes)[same_doc]


def _extract_character_features(
    texts: Texts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    doc_idx = lengths_to_segment_ids(
        np.diff(lengths_to_offsets(texts.character_starts())[texts.offsets])
    )
    for start in range(0, len(code_points), CHUNK_BYTES):
        hashes = code_points[start : start + CHUNK_BYTES].astype(np.uint64)
        for offset in range(1, _LONGEST_NGRAM):
            ends = slice(start + offset, start + offset + CHUNK_BYTES)
            hashes = (
                hashes[: len(code_points[ends])] * GOLDEN_RATIO_64 + code_points[ends]
            )
            same_doc = doc_idx[start : start + len(hashes)] == doc_idx[ends]
            yield doc_idx[ends][same_doc], hashes[same_doc]


def _build_feature_bags(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct hash buckets and their normalized feature weights."""
    blocks = list(_extract_features(texts, bucket_bits))
    keys = np.concatenate(
        [(doc_idx << bucket_bits) | buckets for doc_idx, buckets, _ in blocks]
    )
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    weights = np.bincount(
        inverse, np.concatenate([np.full(len(doc_idx), w) for doc_idx, _, w in blocks])
    )
    doc_idx, buckets = np.divmod(unique_keys, 1 << bucket_bits)
    normalized = weights / np.bincount(doc_idx, weights)[doc_idx]
    splits = np.searchsorted(doc_idx, np.arange(1, len(texts)))
    return zip(
        np.split(buckets.astype(np.uint32), splits),
        np.split(normalized.astype(np.float32), splits),
    )
