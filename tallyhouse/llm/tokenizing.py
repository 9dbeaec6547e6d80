"""Batch text encoding with any tokenizer from the `tokenizers` library.

Plain byte-level BPE never merges a visible character with the whitespace after it, or a letter with
the punctuation after it. Texts can therefore be split at those points into roughly word-sized
pieces whose token ids are context-independent. The ids of recent pieces are cached, and only cache
misses go to the tokenizer. The result matches encoding each whole text, at a fraction of the cost.

Other tokenizers, such as those that normalise the text, fall back to encoding whole texts.
"""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path
from threading import Timer
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Encoding, Tokenizer

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    Texts,
    byte_lookup_table,
    keep_leading_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_BEFORE_END_OF_WIDE_SPACE = byte_lookup_table(b"\x80\x81\x9a\xa0\xc2")
# Punctuation that can start a new piece: the ASCII range from "!" to "/".
_FIRST_MARK, _LAST_MARK = b"!/"
_SLOT_BITS, _SLOT_BYTES, _SLOT_IDS = 22, 15, 8

Spans = tuple[np.ndarray, np.ndarray]


class Tokens(NamedTuple):
    """Token ids for a batch of texts. The ids of text i are `ids[offsets[i]:offsets[i + 1]]`.

    `spans()` returns each token's start and exclusive end as character offsets into the
    concatenated texts. A span covers at least one character and is widened to whole characters.
    """

    ids: np.ndarray
    offsets: np.ndarray
    spans: Callable[[], Spans]


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer file, by default `byte_bpe_50k.json` in `$TOKENIZER_DIR`.

    The content is serialized with the tasks, so only the driver needs access to the file.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    content = file.read_text(encoding="utf-8")
    if json.loads(content)["model"].get("dropout"):
        raise ValueError(
            f"{file} has dropout, so a task that is run again would give other ids"
        )
    return content


class WholeTextEncoder:
    """An encoder that supports any tokenizer and uses the character offsets it reports."""

    def __init__(self, vocabulary: str) -> None:
        self._tokenizer = _load_tokenizer(vocabulary)

    def encode(self, texts: Texts) -> Tokens:
        """Encode each whole text without added special tokens, padding or truncation."""
        strings = texts.to_arrow(pa.large_string()).to_pylist()
        encodings = self._tokenizer.encode_batch(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        offsets = lengths_to_offsets(list(map(len, encodings)))
        return Tokens(ids, offsets, partial(_spans_from_encodings, strings, encodings))


class Encoder:
    """A plain byte-level BPE encoder that caches the token ids of recent pieces."""

    def __init__(self, vocabulary: str) -> None:
        self._tokenizer = _load_tokenizer(vocabulary)
        token_to_id = self._tokenizer.get_vocab()
        # A byte-level token's string has one character per byte.
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int32)
        self._token_bytes[list(token_to_id.values())] = [
            len(token) for token in token_to_id
        ]
        self._id_type = np.min_scalar_type(len(self._token_bytes))
        self._recent = _PieceTable(self._id_type)

    def encode(self, texts: Texts) -> Tokens:
        """Encode each whole text without adding special tokens."""
        split_points = _find_split_points(texts)
        starts = split_points[:-1]
        lengths = np.diff(split_points)
        first_pieces = np.searchsorted(split_points, texts.offsets)
        key_head, key_tail = _spellings(texts, starts, lengths)
        slots, is_hit = self._recent.find(key_head, key_tail)
        _invalidate_words_with_new_punctuation(
            is_hit, texts.data.take(starts), first_pieces
        )
        misses = np.flatnonzero(~is_hit)

        counts = np.empty(len(starts), np.int64)
        cached_ids, counts[is_hit] = self._recent.recall(slots[is_hit])
        new_ids, counts[misses] = self._encode_pieces(
            texts.data,
            starts[misses],
            lengths[misses],
            np.searchsorted(misses, first_pieces),
        )
        self._recent.remember(
            key_head[misses], key_tail[misses], lengths[misses], new_ids, counts[misses]
        )

        offsets = lengths_to_offsets(counts)
        ids = np.empty(offsets[-1], self._id_type)
        is_new = np.zeros(offsets[-1], bool)
        is_new[concat_ranges(offsets[misses], counts[misses])] = True
        ids[is_new], ids[~is_new] = new_ids, cached_ids
        return Tokens(ids, offsets[first_pieces], partial(self._spans, texts, ids))

    def _spans(self, texts: Texts, ids: np.ndarray) -> Spans:
        """Compute character spans from token lengths, since byte-level tokens are contiguous."""
        byte_offsets = lengths_to_offsets(self._token_bytes.take(ids))
        char_offsets = lengths_to_offsets(texts.character_starts())
        return char_offsets[byte_offsets[:-1] + 1] - 1, char_offsets[byte_offsets[1:]]

    def _encode_pieces(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        first_pieces: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pieces, concatenated per text, and return the ids and per-piece token counts."""
        bounds = lengths_to_offsets(lengths)
        joined = Texts(data[concat_ranges(starts, lengths)], bounds[first_pieces])
        encodings = self._tokenizer.encode_batch_fast(
            joined.to_arrow(pa.large_string()).to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self._id_type
        )
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
        )


class _PieceTable:
    """A direct-mapped cache from piece keys (`_spellings`) to token ids: 128 MiB with 16-bit ids."""

    def __init__(self, id_type: np.dtype) -> None:
        self._spellings = np.zeros((1 << _SLOT_BITS, 2), np.uint64)
        self._ids = np.zeros((1 << _SLOT_BITS, _SLOT_IDS), id_type)
        self._no_id = np.iinfo(id_type).max

    def find(
        self, key_head: np.ndarray, key_tail: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's slot and whether it is a cache hit."""
        slots = (
            ((key_head * GOLDEN_RATIO_64 + key_tail) * GOLDEN_RATIO_64)
            >> (64 - _SLOT_BITS)
        ).view(np.int64)
        cached_keys = self._spellings.take(slots, axis=0)
        return slots, (cached_keys[:, 0] == key_head) & (cached_keys[:, 1] == key_tail)

    def recall(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids in `slots` and the token count of each slot."""
        rows = self._ids.take(slots, axis=0)
        is_id = rows != self._no_id
        # View each row's eight flags as one integer, since a popcount is faster than a row sum.
        return (
            rows.ravel().compress(is_id.ravel()),
            np.bitwise_count(is_id.view("u8")).ravel(),
        )

    def remember(
        self,
        key_head: np.ndarray,
        key_tail: np.ndarray,
        lengths: np.ndarray,
        ids: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Cache the pieces whose bytes and ids fit in a slot, evicting any existing entries."""
        cacheable_idx = np.flatnonzero((lengths <= _SLOT_BYTES) & (counts <= _SLOT_IDS))
        slots, first_idx = np.unique(
            self.find(key_head, key_tail)[0][cacheable_idx], return_index=True
        )
        insert_idx = cacheable_idx[first_idx]
        positions = np.arange(_SLOT_IDS)
        padded = ids.take(
            lengths_to_offsets(counts)[insert_idx, None] + positions, mode="clip"
        )
        self._ids[slots] = np.where(
            positions < counts[insert_idx, None], padded, self._no_id
        )
        self._spellings[slots] = np.column_stack(
            [key_head[insert_idx], key_tail[insert_idx]]
        )


def encoder_for(vocabulary: str) -> Encoder | WholeTextEncoder:
    """Create the fastest encoder that supports `vocabulary`, as returned by `read_vocabulary`."""
    encoder_cls = (
        Encoder
        if _supports_piecewise_encoding(json.loads(vocabulary))
        else WholeTextEncoder
    )
    return encoder_cls(vocabulary)


class _EncoderCache:
    """A per-process cache that reuses one encoder across tasks and evicts it after an idle timeout.

    Spark's Python workers outlive a job and would otherwise retain the memory during later jobs.
    """

    idle_seconds = 3.0

    def __init__(self) -> None:
        self._build = lru_cache(maxsize=1)(encoder_for)
        self._expiry = Timer(0, self._build.cache_clear)

    @contextmanager
    def __call__(self, vocabulary: str) -> Iterator[Encoder | WholeTextEncoder]:
        """Yield the cached encoder for `vocabulary`, as returned by `read_vocabulary`."""
        self._expiry.cancel()
        try:
            yield self._build(vocabulary)
        finally:
            self._expiry = Timer(self.idle_seconds, self._build.cache_clear)
            self._expiry.daemon = True
            self._expiry.start()


encoder_cache = _EncoderCache()


def encode_chunks(
    vocabulary: str, chunks: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    """Yield each of a task's chunks with the tokens of its `text` column."""
    with encoder_cache(vocabulary) as encoder:
        for chunk in chunks:
            yield chunk, encoder.encode(Texts.of(chunk["text"]))


def _load_tokenizer(vocabulary: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _spans_from_encodings(texts: list[str], encodings: list[Encoding]) -> Spans:
    offset_pairs = chain.from_iterable(encoding.offsets for encoding in encodings)
    starts, ends = np.fromiter(offset_pairs, np.dtype((np.int64, 2))).T
    lengths = list(map(len, texts))
    counts = list(map(len, encodings))
    # Whitespace trimming can produce zero-width tokens, even at the very end of a text.
    starts = np.minimum(starts, np.repeat(lengths, counts) - 1)
    text_offsets = np.repeat(lengths_to_offsets(lengths)[:-1], counts)
    return text_offsets + starts, text_offsets + np.maximum(ends, starts + 1)


def _find_split_points(texts: Texts) -> np.ndarray:
    """Return the byte offsets of text boundaries and of interior points that no token can span."""
    data = texts.data
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_split[1:-1] & (data[:-1] >= 0x80)) + 1
    is_split[after_multibyte] = ~_BEFORE_END_OF_WIDE_SPACE[data[after_multibyte - 2]]
    is_letter = (data[:-1] | 0x20) - ord("a") < 26
    is_split[1:-1] |= is_letter & (data[1:] >= _FIRST_MARK) & (data[1:] <= _LAST_MARK)
    is_split[texts.offsets] = True
    return np.flatnonzero(is_split)


def _invalidate_words_with_new_punctuation(
    is_hit: np.ndarray, first_byte: np.ndarray, first_pieces: np.ndarray
) -> None:
    """Mark a whole word as a cache miss if its punctuation is uncached.

    Otherwise, the punctuation could merge with that of an earlier piece when misses are concatenated.
    """
    is_word_start = np.append(first_byte <= ord(" "), True)
    is_word_start[first_pieces] = True
    punctuation_misses = np.flatnonzero(~(is_hit | is_word_start[:-1]))
    bounds = np.flatnonzero(is_word_start)
    end_idx = np.unique(np.searchsorted(bounds, punctuation_misses))
    is_hit[
        concat_ranges(bounds[end_idx - 1], bounds[end_idx] - bounds[end_idx - 1])
    ] = False


def _spellings(
    texts: Texts, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each piece's bytes and length into a two-integer key, unique if the piece fits a slot."""
    octets = texts.octets()
    length_bits = np.minimum(lengths, _SLOT_BYTES + 1).astype(np.uint64) << 56
    tail_bytes = keep_leading_bytes(
        octets[starts + 8], np.minimum(lengths, _SLOT_BYTES) - 8
    )
    return keep_leading_bytes(octets[starts], lengths), tail_bytes | length_bits


def _supports_piecewise_encoding(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens_are_words = all(
        all(_LAST_MARK < ord(char) < 0x80 for char in token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and "merges" in model
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and added_tokens_are_words
    )
