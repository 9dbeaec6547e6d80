"""Re-Pair compression of a sequence of ids (Larsson and Moffat, 2000), with random access."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, mix64


@dataclass(frozen=True)
class Grammar:
    """A sequence of symbols and the rules that expand it.

    A symbol s below `len(terminals)` represents the id `terminals[s]`. Higher symbols are
    nonterminals: the r-th expands to the pair `rules[r]`, and to `rule_lengths[r]` ids when fully
    expanded.
    """

    terminals: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int, end: int) -> np.ndarray:
        """Return the ids in `[start, end)`, expanding only the symbols that cover that range."""
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, end)
        base_offset = self._offsets[first]
        symbols = self.sequence[first:last]
        positions = self._offsets[first:last] - base_offset
        expanded = np.empty(self._offsets[last] - base_offset, self.sequence.dtype)
        while len(symbols):
            expanded[positions] = symbols
            to_expand = np.flatnonzero(symbols >= len(self.terminals))
            left, right = self.rules.take(
                symbols[to_expand].astype(int) - len(self.terminals), 0
            ).T
            symbols = np.concatenate([left, right])
            positions = positions[to_expand]
            positions = np.concatenate(
                [positions, positions + self._lengths.take(left)]
            )
        return self.terminals.take(expanded[start - base_offset : end - base_offset])

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(len(self.terminals), np.uint32), self.rule_lengths]
        )

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._lengths.take(self.sequence))


def compress(ids: np.ndarray, min_uses: int = 5) -> Grammar:
    """Replace frequent pairs with nonterminals until no pair occurs `min_uses` times.

    Each pass replaces many pairs at once, skipping occurrences that overlap a more frequent pair.
    `min_uses` must be at least 2. It defaults to 5 because a rule takes the space of four symbols.
    """
    is_present = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_present).astype(np.uint32)
    sequence = (np.cumsum(is_present, dtype=np.uint32) - is_present).take(ids)
    lengths = np.ones(len(terminals), np.uint32)
    rules = [np.empty((0, 2), np.uint32)]
    keep_mask = np.ones(len(sequence), bool)
    # No frequent pair can ever form across a rare one, so its position is never a candidate again.
    # Each pass processes only the symbols in candidate pairs, a set that shrinks quickly.
    active = sequence
    source_indices = np.arange(len(sequence))
    is_candidate = np.ones(len(sequence), bool)
    while True:
        overlapping = _find_overlapping_pairs(active, is_candidate)
        is_candidate[overlapping] = False
        positions, counts = _find_frequent_pairs(
            active, is_candidate, len(lengths), min_uses
        )
        if not len(counts):
            break
        replaced, uses = _select_best_pairs(positions, counts, len(active), min_uses)
        first_positions = replaced[lengths_to_offsets(uses)[:-1]]
        rules.append(
            np.column_stack([active[first_positions], active[first_positions + 1]])
        )
        nonterminals = np.repeat(
            np.arange(len(uses), dtype=np.uint32) + len(lengths), uses
        )
        lengths = np.concatenate(
            [lengths, lengths[rules[-1]].sum(axis=1, dtype=np.uint32)]
        )
        active[replaced] = sequence[source_indices.take(replaced)] = nonterminals
        keep_mask[source_indices[1:].take(replaced)] = False

        is_candidate = np.zeros(len(active), bool)
        is_candidate[positions] = True
        is_candidate[overlapping] = is_candidate[overlapping - 1]
        is_candidate[replaced] = is_candidate[1:].take(replaced)
        is_active = is_candidate | np.roll(is_candidate, 1)
        is_active[1:][replaced] = False
        retained = np.flatnonzero(is_active)
        active = active.take(retained)
        source_indices = source_indices.take(retained)
        is_candidate = is_candidate.take(retained)
    return Grammar(
        terminals,
        np.vstack(rules),
        lengths[len(terminals) :],
        sequence.compress(keep_mask),
    )


def _find_overlapping_pairs(
    sequence: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Return every second position in runs of one symbol, where a pair overlaps its predecessor."""
    repeats = np.flatnonzero((sequence[:-1] == sequence[1:]) & is_candidate[:-1])
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-2) > 1, repeats, 0)
    )
    return repeats[(repeats - run_starts) % 2 == 1]


def _find_frequent_pairs(
    sequence: np.ndarray, is_candidate: np.ndarray, num_symbols: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of frequent pairs, grouped by pair, and each pair's count."""
    positions = np.flatnonzero(is_candidate[:-1])
    position_bits = len(sequence).bit_length()
    if num_symbols**2 << position_bits > np.iinfo(np.int64).max:
        raise ValueError("too many ids for one grammar; use smaller shards")
    sort_keys = sequence.take(positions).astype(np.int64)
    sort_keys *= num_symbols
    sort_keys += sequence[1:].take(positions)
    sort_keys <<= position_bits
    sort_keys |= positions
    sort_keys.sort()
    pairs = sort_keys >> position_bits
    counts = np.diff(
        np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1], [True]]))
    )
    is_frequent = counts >= min_uses
    positions = sort_keys.compress(np.repeat(is_frequent, counts)) & (
        (1 << position_bits) - 1
    )
    return positions, counts[is_frequent]


def _select_best_pairs(
    positions: np.ndarray, counts: np.ndarray, length: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select positions that outrank both neighbours, for pairs with at least `min_uses` of them."""
    # Break ties by hash so that a long repeat shrinks by a constant fraction in each pass.
    ranks = np.empty(len(counts), np.min_scalar_type(len(counts)))
    by_count = np.lexsort([mix64(np.arange(len(counts), dtype=np.uint64)), counts])
    ranks[by_count] = np.arange(1, len(counts) + 1)
    rank_at = np.zeros(length + 1, ranks.dtype)
    rank_at[1:][positions] = np.repeat(ranks, counts)
    is_local_max = (rank_at[1:-1] > np.maximum(rank_at[:-2], rank_at[2:])).take(
        positions
    )
    uses = np.add.reduceat(
        is_local_max, lengths_to_offsets(counts)[:-1], dtype=np.int64
    )
    is_used = uses >= min_uses
    return positions.compress(is_local_max & np.repeat(is_used, counts)), uses[is_used]
