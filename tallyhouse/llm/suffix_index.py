"""A log-structured index of sparse suffix arrays for finding long duplicate substrings by batch.

Each window of `min_length` bytes selects an *anchor* (a minimizer): of the suffixes whose
`DEPTH`-byte prefix lies within the window, the one with the smallest prefix hash. Identical windows
select the same anchor, so only anchors need to be indexed, about one suffix in 85 for 200-byte
windows. An anchor's *context* is the span covered by all the windows that selected it.

A suffix array is a range-partitioned table of anchors, sorted by prefix and then by a digest of the
context. Candidate matches are therefore adjacent, and a scan only needs to compare neighbouring
rows. A passage shared by many documents is spread across partitions, which avoids skew.
"""

from functools import partial, reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import GOLDEN_RATIO_64, Texts
from tallyhouse.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    select_keyed_texts,
    materialize_corpus,
)
from tallyhouse.llm.workers import Batches, map_batches, row_chunks
from tallyhouse.sources.files import publish
from tallyhouse.sources.scratch import release

DEPTH = 32

_COLUMNS = ["prefix", "digest", *KEY, "start", "length"]
_SCHEMA = f"prefix binary, digest bigint, {KEY_SCHEMA}, start int, length int"
_SCANNED_SCHEMA = (
    f"{_SCHEMA}, is_new boolean, is_copy boolean, is_rival boolean, is_edge boolean"
)
_WINDOWS_PER_BATCH = 1 << 15


def extract_anchors(docs: DataFrame, min_length: int) -> DataFrame:
    """Return each anchor's `prefix` with its context's `digest`, document key, `start` and `length`."""
    if min_length < DEPTH:
        raise ValueError(f"min_length must be at least {DEPTH}")
    return map_batches(
        select_keyed_texts(docs), partial(_extract_anchor_batches, min_length), _SCHEMA
    )


class _Level(NamedTuple):
    """A suffix array and its backing scratch table, which is None if loaded from a saved index."""

    batches: int
    suffixes: DataFrame
    scratch: DataFrame | None = None


class SuffixIndex:
    """An index of suffix arrays holding 1, 2, 4, ... batches, so n batches need about log n levels."""

    def __init__(self) -> None:
        self._levels: list[_Level] = []

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str, batches: int) -> "SuffixIndex":
        """Load the index that was saved after the given number of batches."""
        # The latest batch has its own level. Earlier level sizes are the set bits of `batches - 1`.
        powers = (1 << bit for bit in reversed(range(batches.bit_length())))
        sizes = (
            [*(size for size in powers if size & (batches - 1)), 1] if batches else []
        )
        index = cls()
        index._levels = [
            _Level(size, spark.read.schema(_SCHEMA).parquet(f"{index_dir}/{name}"))
            for size, name in zip(sizes, _level_names(sizes))
        ]
        return index

    def save(self, index_dir: str) -> None:
        """Write the levels created since the index was loaded from `index_dir`."""
        for level, name in zip(self._levels, _level_names(self.level_sizes)):
            if level.scratch is not None:
                suffixes = level.suffixes.sortWithinPartitions(_COLUMNS)
                publish(suffixes, index_dir, name, compression="zstd")

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [level.batches for level in self._levels]

    def add(self, batch: DataFrame, with_known: bool = False) -> DataFrame:
        """Index a materialized `extract_anchors` batch and return matching anchors, existing or new.

        `is_copy` means that the whole context is duplicated elsewhere. `is_rival` flags at least one
        anchor of each context that shares its prefix with another, and so may share some windows.
        Existing anchors returned by an earlier call may be omitted unless `with_known` is set.
        """
        self._merge_equal_levels()
        batch = batch.select(_COLUMNS)
        scan = partial(_scan_partition, with_known)
        candidates = self._sharing_a_prefix(batch)
        anchors = batch.withColumn("is_new", lit(True)).union(
            candidates.withColumn("is_new", lit(False))
        )
        scanned = materialize_corpus(
            map_batches(_sort_by_suffix(anchors), scan, _SCANNED_SCHEMA)
        )
        release(candidates)
        self._levels.append(
            _Level(1, scanned.filter("is_new").select(_COLUMNS), scanned)
        )

        # The first and last row of each partition suffice to find matches across partitions.
        boundary_rows = scanned.filter("is_edge").select(anchors.columns).repartition(1)
        boundary_scan = map_batches(
            boundary_rows.sortWithinPartitions(_COLUMNS), scan, _SCANNED_SCHEMA
        )
        return materialize_corpus(
            scanned.union(boundary_scan)
            .filter("is_copy or is_rival")
            .drop("is_new", "is_edge")
        )

    def close(self) -> None:
        """Release the scratch storage of all levels. Saved levels are not deleted."""
        _release_levels(self._levels)
        self._levels = []

    def _sharing_a_prefix(self, batch: DataFrame) -> DataFrame:
        """Semi-join the levels to a batch's prefixes and materialize the matching suffixes."""
        if not self._levels:
            return materialize_corpus(batch.limit(0))
        # Materialize first: Spark cannot split skewed keys in a join directly above an aggregation.
        prefixes = materialize_corpus(batch.select("prefix").distinct())
        candidates = materialize_corpus(
            _union_levels(self._levels).join(
                prefixes.hint("merge"), "prefix", "left_semi"
            )
        )
        release(prefixes)
        return candidates

    def _merge_equal_levels(self) -> None:
        """Compact equal-sized levels, cascading like a binary counter's carry, in a single merge."""
        to_merge = [self._levels.pop()] if self._levels else []
        while self._levels and self._levels[-1].batches == sum(
            level.batches for level in to_merge
        ):
            to_merge.append(self._levels.pop())
        if len(to_merge) > 1:
            merged = materialize_corpus(_sort_by_suffix(_union_levels(to_merge)))
            _release_levels(to_merge)
            to_merge = [
                _Level(sum(level.batches for level in to_merge), merged, merged)
            ]
        self._levels += to_merge


def _level_names(sizes: list[int]) -> list[str]:
    """Name each level after the zero-based indices of its first and last batch."""
    return [f"{start}-{end - 1}" for start, end in pairwise([0, *accumulate(sizes)])]


def _release_levels(levels: list[_Level]) -> None:
    release(*(level.scratch for level in levels if level.scratch is not None))


def _union_levels(levels: list[_Level]) -> DataFrame:
    return reduce(DataFrame.union, (level.suffixes for level in levels))


def _sort_by_suffix(anchors: DataFrame) -> DataFrame:
    return anchors.repartitionByRange(*_COLUMNS).sortWithinPartitions(_COLUMNS)


def _extract_anchor_batches(min_length: int, batches: Batches) -> Batches:
    for chunk in row_chunks(batches):
        texts = Texts.of(chunk["text"])
        if len(texts.data) < min_length:
            continue
        run_starts, run_anchors = _select_anchors(texts, min_length)
        # Split runs of windows sharing an anchor so that no window crosses a document boundary.
        starts = np.union1d(run_starts, texts.offsets[texts.offsets < len(texts.data)])
        doc_idx = texts.text_at(starts)
        ends = np.append(starts[1:] - 1 + min_length, len(texts.data))
        ends = np.minimum(ends, texts.offsets[doc_idx + 1])
        is_long_enough = ends - starts >= min_length
        starts, ends, doc_idx = (
            starts[is_long_enough],
            ends[is_long_enough],
            doc_idx[is_long_enough],
        )

        anchor_positions = run_anchors[np.searchsorted(run_starts, starts, "right") - 1]
        prefixes = sliding_window_view(texts.data, DEPTH)[anchor_positions].ravel()
        content = texts.data.tobytes()
        contexts = (
            content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )
        yield pa.record_batch(
            [
                Texts(prefixes, DEPTH * np.arange(len(doc_idx) + 1)).to_arrow(
                    pa.binary()
                ),
                np.fromiter(map(xxh3_64_intdigest, contexts), np.uint64).view(np.int64),
                *chunk.select(KEY).take(doc_idx).columns,
                (starts - texts.offsets[doc_idx]).astype(np.int32),
                (ends - starts).astype(np.int32),
            ],
            _COLUMNS,
        )


def _select_anchors(texts: Texts, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor position of each run of windows that share an anchor."""
    octets = texts.octets()
    n_candidates = min_length - DEPTH + 1
    n_windows = len(texts.data) - min_length + 1
    run_starts, run_anchors, prev_anchor = [], [], -1
    for start in range(0, n_windows, _WINDOWS_PER_BATCH):
        end = min(start + _WINDOWS_PER_BATCH, n_windows) + n_candidates - 1
        hashes = octets[start:end] * GOLDEN_RATIO_64
        hashes = (
            hashes ^ (hashes >> 32) ^ octets[DEPTH - 8 :][start:end]
        ) * GOLDEN_RATIO_64
        # Pack the position into the low 32 bits so the minimum gives the argmin, leftmost on ties.
        minima = (hashes >> 32 << 32) | np.arange(start, end, dtype=np.uint64)
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        anchor_positions = (minima & 0xFFFFFFFF).view(np.int64)
        change_idx = np.flatnonzero(np.diff(anchor_positions, prepend=prev_anchor) != 0)
        run_starts.append(start + change_idx)
        run_anchors.append(anchor_positions[change_idx])
        prev_anchor = anchor_positions[-1]
    return np.concatenate(run_starts), np.concatenate(run_anchors)


def _scan_partition(with_known: bool, batches: Batches) -> Batches:
    """Flag rows that match an adjacent row in a sorted partition.

    Matches between two previously indexed rows are skipped unless `with_known` is set.
    """
    batches = filter(len, batches)
    lookbehind, batch = [], next(batches, None)
    while batch is not None:
        next_batch = next(batches, None)
        lookahead = [] if next_batch is None else [next_batch[:1]]
        rows = pa.concat_batches([*lookbehind, batch, *lookahead])
        same_prefix, same_digest, has_new = (
            op(rows[name][:-1], rows[name][1:]).to_numpy(zero_copy_only=False)
            for op, name in (
                (pc.equal, "prefix"),
                (pc.equal, "digest"),
                (pc.or_, "is_new"),
            )
        )
        for name, digest_mask in (("is_copy", same_digest), ("is_rival", ~same_digest)):
            pair_matches = np.pad(same_prefix & (has_new | with_known) & digest_mask, 1)
            rows = rows.append_column(
                name, pa.array(pair_matches[:-1] | pair_matches[1:])
            )
        is_edge = np.isin(np.arange(len(rows)), [0, len(rows) - 1])
        yield rows.append_column("is_edge", pa.array(is_edge)).slice(
            len(lookbehind), len(batch)
        )
        lookbehind, batch = [batch[-1:]], next_batch
