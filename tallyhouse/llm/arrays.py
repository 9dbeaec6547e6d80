"""NumPy utilities for vectorized text processing."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, the usual odd multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Texts(NamedTuple):
    """Texts in a contiguous UTF-8 buffer: text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        if not len(texts):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        texts = texts.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def to_arrow(self, dtype: pa.DataType) -> pa.Array:
        """Convert the texts to an Arrow string or binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(dtype)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each byte position. Positions must be in ascending order."""
        return lengths_to_segment_ids(np.diff(np.searchsorted(positions, self.offsets)))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of maximal True runs in `mask`, split at text boundaries."""
        continues = np.zeros(len(mask) + 1, bool)
        continues[1:-1] = mask[1:] & mask[:-1]
        continues[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues[:-1])
        return starts, np.flatnonzero(mask & ~continues[1:]) + 1

    def octets(self) -> np.ndarray:
        """Return the little-endian uint64 at each byte offset, zero-padded past the buffer end."""
        padded = np.concatenate([self.data, np.zeros(48, np.uint8)])
        return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each span using its length and its first and last eight bytes."""
        packed, lengths = self.octets(), ends - starts
        head = keep_leading_bytes(packed[starts], lengths)
        tail = keep_leading_bytes(packed[np.maximum(ends - 8, starts)], lengths)
        return mix64(mix64(head) + tail + lengths.astype(np.uint64))

    def character_starts(self) -> np.ndarray:
        """Return a boolean mask of the bytes that start a UTF-8 character."""
        return (self.data & 0xC0) != 0x80


def keep_leading_bytes(packed: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Keep the first `counts` bytes of each `Texts.octets` value and zero the rest."""
    return packed & _LOW_BYTE_MASKS.take(counts, mode="clip")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    values = (values ^ (values >> 29)) * GOLDEN_RATIO_64
    return values ^ (values >> 32)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table marking the byte values in `members`."""
    return np.isin(np.arange(256), np.frombuffer(members, np.uint8))
