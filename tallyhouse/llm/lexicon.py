"""Word tokenization with leetspeak normalization, and lexicons of toxic terms."""

from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import Texts, byte_lookup_table, keep_leading_bytes, mix64
from tallyhouse.llm.training import Examples
from tallyhouse.llm.workers import text_chunks

IS_LETTER = byte_lookup_table(ascii_letters.encode() + bytes(range(0x80, 0x100)))

# Leetspeak symbols used to evade filters, and the letters that they replace.
_SIGNS, _MEANINGS = b"013457@$!*", b"oieastasi*"
_IS_LEET_SYMBOL = byte_lookup_table(_SIGNS)
_LEET_TRANSLATION = np.frombuffer(bytes.maketrans(_SIGNS, _MEANINGS), np.uint8)
# Stem lengths in bytes. A lexicon holds stems as well as whole words to cover unseen inflections.
_STEM_BYTES = (4, 5, 6)


class Words(NamedTuple):
    """Each word's document index, hash, first eight bytes, byte length and leetspeak flag."""

    doc: np.ndarray
    hashes: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    is_disguised: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase letter runs, decoding leetspeak symbols just before a letter."""
        cleaned = pc.replace_substring_regex(
            texts, r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]", " "
        )
        data, offsets = Texts.of(pc.utf8_lower(cleaned))
        is_letter = IS_LETTER.take(data)
        leet_indices = np.flatnonzero(_IS_LEET_SYMBOL.take(data[:-1]) & is_letter[1:])
        leet_indices = leet_indices[~np.isin(leet_indices + 1, offsets)]
        normalized = Texts(data.copy(), offsets)
        normalized.data[leet_indices], is_letter[leet_indices] = (
            _LEET_TRANSLATION[data[leet_indices]],
            True,
        )
        starts, ends = normalized.runs(is_letter)
        is_obfuscated = np.zeros(len(starts), bool)
        is_obfuscated[np.searchsorted(starts, leet_indices, "right") - 1] = True
        hashes = normalized.span_hashes(starts, ends)
        prefixes = normalized.octets()[starts]
        return cls(
            normalized.text_at(starts), hashes, prefixes, ends - starts, is_obfuscated
        )

    def stems(self) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and stem hashes for each stem length, skipping shorter words."""
        for size in _STEM_BYTES:
            word_indices = np.flatnonzero(self.lengths >= size)
            yield word_indices, mix64(
                keep_leading_bytes(self.heads[word_indices], size)
            )


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of words and stems, each with a positive weight."""

    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, words: Iterable[str]) -> "Lexicon":
        """Build a lexicon of whole words, each with a weight of 1."""
        terms = np.unique(Words.of(pa.array(list(words), pa.string())).hashes)
        return cls(terms, np.ones(len(terms)))

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        """Return the weight of each hash, or 0 if it is not in the lexicon."""
        # Nearly all lookups miss, and prefiltering on the top bits is faster than a binary search.
        occupied = np.zeros(1 << 18, bool)
        occupied[self.terms >> 46] = True
        candidates = np.flatnonzero(occupied.take((hashes >> 46).view(np.int64)))
        nearest = np.searchsorted(self.terms[:-1], hashes[candidates])
        weights = np.zeros(len(hashes), np.float32)
        weights[candidates] = self.weights[nearest] * (
            self.terms[nearest] == hashes[candidates]
        )
        return weights


class TermCounts:
    """Counts by fold and label of the terms that occur in more than one toxic example.

    A word counts once per example, and a stem once for each distinct word that starts with it.
    """

    def __init__(
        self, examples: Examples, fold_ids: np.ndarray, num_folds: int
    ) -> None:
        toxic_chunks = text_chunks(examples.texts.filter(pa.array(examples.labels)))
        toxic_terms = [
            terms
            for texts in toxic_chunks
            for _, terms in _distinct_terms(texts, per_word=False)
        ]
        terms, doc_counts = np.unique(
            np.concatenate([np.empty(0, "u8"), *toxic_terms]), return_counts=True
        )
        vocabulary = Lexicon(
            terms[doc_counts > 1], 1 + np.arange((doc_counts > 1).sum())
        )
        self._terms = vocabulary.terms
        # Row 0 counts all out-of-vocabulary terms.
        self._counts = np.zeros((len(self._terms) + 1, num_folds, 2), np.int32)
        offset = 0
        for texts in text_chunks(examples.texts):
            for doc, hashes in _distinct_terms(texts, per_word=True):
                row = vocabulary.weigh(hashes)
                label = examples.labels[offset + doc]
                np.add.at(
                    self._counts,
                    (row.astype(int), fold_ids[offset + doc], label.astype(int)),
                    1,
                )
            offset += len(texts)

    def lexicon(
        self, held_out_fold: int | None = None, min_score: float = 5.0
    ) -> Lexicon:
        """Build a lexicon of terms found mostly in toxic examples, optionally excluding one fold.

        A term's weight is the log-likelihood ratio of its toxic rate against the base rate.
        """
        fold_mask = np.arange(self._counts.shape[1]) != held_out_fold
        clean, toxic = self._counts[:, fold_mask].sum(axis=1).T
        base_rate = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
        clean, toxic = clean[1:], toxic[1:]
        rate = (toxic + 0.1 * base_rate) / (toxic + clean + 0.1)
        scores = toxic * np.log(rate / base_rate) + clean * np.log(
            (1 - rate) / (1 - base_rate)
        )
        is_selected = (scores >= min_score) & (rate > 1 - (1 - base_rate) / 4)
        return Lexicon(self._terms[is_selected], scores[is_selected])


def _distinct_terms(
    texts: pa.Array, per_word: bool
) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Yield document indices and term hashes, deduplicated per document or per word within it."""
    words = Words.of(texts)
    for word_indices, hashes in [
        (np.arange(len(words.doc)), words.hashes),
        *words.stems(),
    ]:
        doc = words.doc[word_indices]
        dedup_keys = words.hashes[word_indices] if per_word else hashes
        _, first_indices = np.unique(
            dedup_keys + doc.astype(np.uint64), return_index=True
        )
        yield doc[first_indices], hashes[first_indices]
