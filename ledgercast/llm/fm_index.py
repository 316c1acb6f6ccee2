"""FM-index for one shard of passages: a Burrows-Wheeler transform stored in a Huffman-shaped wavelet tree.

Symbols are zero-based word ids. All searches in a shard are vectorized together, with one array operation per step.
"""

import numpy as np

from ledgercast.llm.arrays import lengths_to_offsets, run_offsets


class WaveletTree:
    """A wavelet tree that answers rank queries over a sequence, using space close to the sequence's entropy.

    Symbols must be numbered by ascending frequency. This puts the longest codes first, so each level is a single bit
    vector, and symbols whose codes have ended are truncated from its tail.
    """

    def __init__(self, sequence: np.ndarray, counts: np.ndarray) -> None:
        self._lengths = _huffman_lengths(counts)
        self._depth = int(self._lengths[0])
        self._codes = lengths_to_offsets(
            1 << self._depth - self._lengths.astype(np.int64)
        )[:-1]
        self._levels = []
        codes = self._codes[sequence]
        for level in range(self._depth):
            children = codes >> self._depth - 1 - level
            bits = (children & 1).astype(bool)
            words = np.packbits(
                np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little"
            ).view("<u8")
            # The next-level position is the rank of the bit plus the sizes of earlier children with the opposite bit.
            sizes = np.bincount(children).reshape(-1, 2)
            child_offsets = np.column_stack(
                (lengths_to_offsets(sizes[:, 1])[:-1], np.cumsum(sizes[:, 0]))
            ).ravel()
            self._levels.append(
                (
                    words,
                    lengths_to_offsets(np.bitwise_count(words)).astype(np.int32),
                    child_offsets,
                )
            )
            rank1 = np.cumsum(bits) - bits
            next_codes = np.empty_like(codes)
            next_codes[
                np.where(bits, rank1, np.arange(len(bits)) - rank1)
                + child_offsets[children]
            ] = codes
            codes = next_codes[: counts[self._lengths > level + 1].sum()]

    @property
    def n_bits(self) -> int:
        return sum(64 * len(words) for words, _, _ in self._levels)

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the count of smaller symbols plus that of ``symbols[i]`` before ``positions[:, i]``."""
        lengths = self._lengths[symbols]
        order = np.argsort(lengths, kind="stable")
        active_starts = np.cumsum(np.bincount(lengths))[:-1]
        codes = self._codes[symbols[order]]
        mapped_positions = positions.take(order, axis=1)
        for level, ((words, ranks, child_offsets), start) in enumerate(
            zip(self._levels, active_starts)
        ):
            children = codes[start:] >> self._depth - 1 - level
            pos = mapped_positions[:, start:]
            word_idx = pos >> 6
            rank1 = ranks[word_idx] + np.bitwise_count(
                words[word_idx] & ((1 << (pos & 63)) - 1).view(np.uint64)
            )
            mapped_positions[:, start:] = (
                np.where(children & 1, rank1, pos - rank1) + child_offsets[children]
            )
        result = np.empty_like(mapped_positions)
        result[:, order] = mapped_positions
        return result


class FmIndex:
    """An FM-index over one or more non-empty passages, each with an integer owner id."""

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray
    ) -> None:
        text = np.insert(symbols, offsets[1:], symbols.max() + 1)
        counts = np.bincount(text)
        frequency_order = np.argsort(counts, kind="stable")
        self._renumbered = np.argsort(frequency_order)
        counts = counts[frequency_order]
        text = self._renumbered[text]

        # Give each passage's terminator a unique rank so that matches cannot cross passage boundaries.
        ranks = lengths_to_offsets(counts)[text]
        ranks[offsets[1:] + np.arange(len(owners))] += np.arange(len(owners))
        suffixes, self._shared = _build_suffix_and_lcp_arrays(ranks)
        self._transform = WaveletTree(text[suffixes - 1], counts)
        self._owners = _build_min_segment_tree(
            np.repeat(owners, np.diff(offsets) + 1)[suffixes]
        )
        self._parents = np.stack(
            (
                _previous_smaller_indices(self._shared),
                len(text) - _previous_smaller_indices(self._shared[::-1])[::-1],
            )
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length from each position against indexed passages with a smaller owner id.

        Query passages must be non-empty and are scanned right to left. Backward search prepends the next symbol to the
        current match. If no occurrence has a smaller owner id, the match is shortened to its parent in the suffix tree
        and the symbol is retried.
        """
        symbols, statistics = self._renumbered[symbols], np.zeros(
            len(symbols), np.int32
        )
        pos, starts, match_lengths = (
            offsets[1:] - 1,
            offsets[:-1],
            np.zeros(len(owners), np.int32),
        )
        intervals = np.repeat([[0], [len(self._shared) - 1]], len(owners), axis=1)
        while pos.size:
            next_intervals = self._transform.sorted_places(symbols[pos], intervals)
            can_extend = _range_has_smaller(self._owners, *next_intervals, owners)
            should_advance = can_extend | (match_lengths == 0)
            boundary = np.where(
                self._shared[intervals[0]] >= self._shared[intervals[1]],
                intervals[0],
                intervals[1],
            )
            intervals = np.where(
                can_extend, next_intervals, self._parents.take(boundary, axis=1)
            )
            statistics[pos] = match_lengths = np.where(
                can_extend, match_lengths + 1, self._shared[boundary]
            )
            pos = pos - should_advance
            if not (active := pos >= starts).all():
                pos, starts, match_lengths, owners, intervals = (
                    arr[..., active]
                    for arr in (pos, starts, match_lengths, owners, intervals)
                )
        return statistics


def _huffman_lengths(counts: np.ndarray) -> np.ndarray:
    """Return the Huffman code lengths for two or more counts in ascending order."""
    n, weights = len(counts), counts.tolist()
    parents = [0] * (2 * n - 2)
    next_leaf = 0
    next_internal = n
    for node in range(n, 2 * n - 1):
        weight = 0
        for _ in range(2):
            if next_leaf < n and (
                next_internal == node or weights[next_leaf] <= weights[next_internal]
            ):
                child, next_leaf = next_leaf, next_leaf + 1
            else:
                child = next_internal
                next_internal = next_internal + 1
            parents[child] = node
            weight += weights[child]
        weights.append(weight)
    depths = [0] * (2 * n - 1)
    for node in reversed(range(2 * n - 2)):
        depths[node] = depths[parents[node]] + 1
    return np.array(depths[:n], np.uint8)


def _build_suffix_and_lcp_arrays(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the longest common prefix (LCP) array with a 0 at each end."""
    n = len(ranks)
    suffixes = np.arange(len(ranks))
    rank_history = []
    keys = ranks
    while True:
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        group_offsets = run_offsets(keys[order])
        if len(group_offsets) > n:
            break
        sorted_ranks = np.repeat(group_offsets[:-1], np.diff(group_offsets))
        ranks = np.empty(n, np.int32)
        ranks[suffixes] = sorted_ranks
        keys = sorted_ranks * n + ranks.take(
            suffixes + (1 << len(rank_history)), mode="clip"
        )
        rank_history.append(ranks)
    lcp = np.zeros(n - 1, np.int32)
    while rank_history:
        ranks = rank_history.pop()
        lcp += (ranks[suffixes[1:] + lcp] == ranks[suffixes[:-1] + lcp]) * np.int32(
            1 << len(rank_history)
        )
    return suffixes, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max()))


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Find the index of each previous smaller value by pointer jumping. Zeros map to 0; the first value must be 0."""
    previous = np.where(values > 0, np.arange(-1, len(values) - 1, dtype=np.int32), 0)
    pending = np.flatnonzero(values)
    while (pending := pending[values[previous[pending]] >= values[pending]]).size:
        previous[pending] = previous[previous[pending]]
    return previous


def _build_min_segment_tree(values: np.ndarray) -> np.ndarray:
    """Build a range-minimum segment tree in binary heap layout, with ``values`` at the start of the second half."""
    levels = [
        np.pad(values, (0, (1 << len(values).bit_length()) - len(values)), mode="edge")
    ]
    while len(levels[-1]) > 1:
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    return np.concatenate([levels[-1], *reversed(levels)])


def _range_has_smaller(
    tree: np.ndarray, starts: np.ndarray, stops: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return whether each range of a range-minimum segment tree contains a value below its bound."""
    found = np.zeros(len(bounds), bool)
    pending = np.flatnonzero(starts < stops)
    starts = starts[pending] + len(tree) // 2
    stops = stops[pending] + len(tree) // 2
    while pending.size:
        found[pending] = has_smaller = (
            np.minimum(tree[starts], tree[stops - 1]) < bounds[pending]
        )
        starts, stops = starts + 1 >> 1, stops >> 1
        active = ~has_smaller & (starts < stops)
        pending = pending[active]
        starts = starts[active]
        stops = stops[active]
    return found
