"""A run-length encoded Burrows-Wheeler transform (BWT) of one shard of passages.

Implements the r-index of Gagie, Navarro and Prezza (2018). It stores a few values per run of equal
BWT symbols and none per byte, so it is compact for repetitive input.
"""

from collections.abc import Sequence

import numpy as np

from tablesweep.llm.batches import sizes_to_offsets, find_run_starts


class RunLengthIndex:
    """An r-index over the concatenated ``passages``, each followed by a unique terminator.

    Passage i starts at position ``offsets[i]``. Run r covers ``lengths[r]`` rows of ``symbols[r]``
    starting at row ``starts[r]``. The suffix array is sampled only at both ends of each run.
    """

    def __init__(self, passages: Sequence[bytes]) -> None:
        self.offsets = sizes_to_offsets(
            np.array([len(passage) + 1 for passage in passages])
        )
        data = b"\0".join(passages) + b"\0"
        text = np.frombuffer(data, np.uint8).astype(np.int32) + len(passages)
        text[self.offsets[1:] - 1] = np.arange(len(passages))
        suffix_array = _build_suffix_array(text)
        bwt = text[suffix_array - 1]

        self.starts = find_run_starts(bwt).astype(np.int32)
        self.lengths = np.diff(self.starts, append=np.int32(len(text)))
        self.symbols = bwt[self.starts]
        self.first_samples = suffix_array[self.starts]
        self.last_samples = suffix_array[self.starts + self.lengths - 1]
        self._steps = self._backward_steps(data)

    def matching_statistics(self, mask: np.ndarray | None = None) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position.

        If ``mask`` is given, only the selected positions are matched with each other; the rest get 0.
        """
        suffix_array, lcp = self._stream()
        rows = (
            np.arange(len(suffix_array))
            if mask is None
            else np.flatnonzero(mask[suffix_array])
        )
        # A suffix's longest match is in an adjacent selected row, and is the minimum LCP between them.
        next_lcp = np.minimum.reduceat(lcp, rows + 1)
        match_lengths = np.zeros(len(suffix_array), np.int32)
        match_lengths[suffix_array[rows]] = np.maximum(next_lcp, np.roll(next_lcp, 1))
        return match_lengths

    def _stream(self) -> tuple[np.ndarray, np.ndarray]:
        """Reconstruct the suffix array and the longest common prefix (LCP) array.

        Each LCP entry compares a row with the previous one, and a 0 sentinel is appended.

        All passages are traversed backward in lockstep using the LF mapping. Within a run, the
        previous row is preceded by the same byte, so the LCP grows by one. At the start of a run
        it is reset to the value computed from the suffix array samples.
        """
        sizes = np.diff(self.offsets) - 1
        # Terminators sort first and in order, so passage i ends in row i.
        rows = np.argsort(-sizes).astype(np.int32)
        ends = self.offsets[1:][rows] - 1
        current_lcp = np.zeros(len(rows), np.int32)
        suffix_array, lcp = np.zeros((2, self.offsets[-1] + 1), np.int32)
        suffix_array[rows] = ends
        active_counts = np.searchsorted(-sizes[rows], -np.arange(sizes.max()))
        for step, n_active in enumerate(active_counts.tolist(), start=1):
            rows = rows[:n_active]
            runs = self.starts.searchsorted(rows, "right") - 1
            run_starts, lf_offsets, boundary_lcp = self._steps.take(runs, axis=0).T
            current_lcp = np.where(
                rows == run_starts, boundary_lcp, current_lcp[:n_active] + 1
            )
            rows = rows + lf_offsets
            suffix_array[rows], lcp[rows] = ends[:n_active] - step, current_lcp
        return suffix_array[:-1], lcp

    def _backward_steps(self, data: bytes) -> np.ndarray:
        """Build a table of each run's first row, LF-mapping offset and LCP at the mapped row.

        The LF mapping orders runs by symbol. At each boundary between two runs, their suffix array
        samples identify the suffixes that become adjacent.
        """
        by_symbol = np.argsort(self.symbols, kind="stable")
        prev_pos = (self.last_samples[by_symbol[:-1]] - 1) % len(data)
        next_pos = (self.first_samples[by_symbol[1:]] - 1) % len(data)
        remaining = np.repeat(self.offsets[1:] - 1, np.diff(self.offsets)) - np.arange(
            len(data)
        )
        lcp = _common_prefix_lengths(
            data,
            prev_pos,
            next_pos,
            np.minimum(remaining[prev_pos], remaining[next_pos]),
        )
        steps = np.zeros((len(self.starts), 3), np.int32)
        steps[:, 0] = self.starts
        steps[by_symbol, 1] = (
            sizes_to_offsets(self.lengths[by_symbol])[:-1] - self.starts[by_symbol]
        )
        steps[by_symbol[1:], 2] = lcp
        return steps


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the tied suffixes in each round."""
    symbol_bits = int(text.max()).bit_length() or 1
    prefix_length = 63 // symbol_bits
    padded = np.pad(text, (0, prefix_length))
    keys = np.zeros(len(text), np.int64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[shift : shift + len(text)]

    suffix_array = np.argsort(keys)
    tied = suffix_array
    rows = np.arange(len(text))
    keys = keys[suffix_array]
    ranks = np.empty(len(text), np.int32)
    while len(tied):
        group_starts = find_run_starts(keys)
        sizes = np.diff(group_starts, append=len(keys))
        group_ranks = np.repeat(rows[group_starts], sizes)
        ranks[tied] = group_ranks
        tied_indices = np.flatnonzero(np.repeat(sizes > 1, sizes))
        tied = tied[tied_indices]
        rows = rows[tied_indices]
        keys = group_ranks[tied_indices] << 32 | ranks[tied + prefix_length]
        order = np.argsort(keys, kind="stable")
        tied, keys = tied[order], keys[order]
        suffix_array[rows] = tied
        prefix_length *= 2
    return suffix_array.astype(np.int32)


def _common_prefix_lengths(
    data: bytes, a: np.ndarray, b: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the common prefix lengths at positions ``a`` and ``b``, capped at ``max_lengths``.

    Compares eight bytes at a time.
    """
    words = np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,)).copy()
    lengths = np.zeros(len(a), np.int32)
    active, offset = np.arange(len(a)), 0
    while len(active):
        diff_bits = words[a[active] + offset] ^ words[b[active] + offset]
        lengths[active] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        offset += 8
        active = active[(diff_bits == 0) & (max_lengths[active] > offset)]
    return np.minimum(lengths, max_lengths)
