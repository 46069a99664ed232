"""A run-length index, or r-index (Gagie, Navarro and Prezza, 2018), over a collection of byte strings.

The Burrows-Wheeler transform (BWT) is run-length encoded, and the suffix array is sampled only at the
two ends of each run. A repetitive collection has few runs. The samples are sufficient to stream matching
statistics (Boucher et al., "PHONI", 2021), both for a query text and for the collection itself.

In this module, a *text* is an array of symbols: each string's byte values plus one, followed by a separator.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wetlane.llm.arrays import Texts, lengths_to_offsets, ranges, run_start_mask

SEPARATOR = 0

_SYMBOL_BITS = 9
_UNKNOWN_SYMBOL = 257
_SYMBOLS_PER_LANE = 500
_SHORT_MATCH_LENGTH = 16


def encode_symbols(strings: Texts) -> np.ndarray:
    """Encode `strings` as a single symbol array. All strings must be non-empty."""
    return np.insert(strings.data.astype(np.uint16) + 1, strings.offsets[1:], SEPARATOR)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(text)
    prefix_length = 63 // _SYMBOL_BITS
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= _SYMBOL_BITS
        keys[: max(size - offset, 0)] |= text[offset:]
    suffix_array = np.empty(size, np.int32)
    rank = np.zeros(size + 1, np.int32)
    rows = suffixes = np.arange(size, dtype=np.int32)
    while len(rows):
        key_order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffixes[key_order]
        is_group_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(rows * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes].astype(np.int64) << 32 | rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class RunLengthIndex:
    """Stores the text (to compute match lengths), one bit per BWT row and per-run metadata, but no suffix array."""

    def __init__(self, text: np.ndarray):
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        self._text = text
        is_run_start = run_start_mask(bwt) | (bwt == SEPARATOR)
        self._run_starts = np.append(np.flatnonzero(is_run_start), len(text)).astype(
            np.int32
        )
        self._head_bits = np.packbits(
            np.pad(is_run_start, (0, -len(is_run_start) % 64)), bitorder="little"
        ).view("<u8")
        self._heads_before = lengths_to_offsets(np.bitwise_count(self._head_bits))
        self._run_symbols = bwt[self._run_starts[:-1]]
        self._first_samples, self._last_samples = (
            suffix_array[self._run_starts[:-1]],
            suffix_array[self._run_starts[1:] - 1],
        )
        symbol_order = np.argsort(self._run_symbols, kind="stable")
        self._runs_by_symbol = (
            self._run_symbols[symbol_order].astype(np.int64) << 32 | symbol_order
        )
        # LF mapping: a row plus its run's shift is the row of the suffix that starts one position earlier.
        self._shifts = -self._run_starts[:-1]
        self._shifts[symbol_order] += lengths_to_offsets(
            np.diff(self._run_starts)[symbol_order]
        )[:-1]

    @property
    def n_runs(self) -> int:
        return len(self._run_symbols)

    def matching_statistics(self, query: np.ndarray, max_length: int) -> np.ndarray:
        """Return the length of the longest indexed substring at each position of `query`, capped at `max_length`.

        The query is scanned from right to left, vectorised over overlapping lanes that advance in lockstep.
        """
        lane_starts = np.arange(0, len(query), _SYMBOLS_PER_LANE)
        padded_query = np.pad(query, (0, _SYMBOLS_PER_LANE + 2 * max_length))
        padded_query[padded_query == SEPARATOR] = _UNKNOWN_SYMBOL
        query_windows = sliding_window_view(padded_query, max_length)
        text_windows = sliding_window_view(
            np.pad(self._text, (1, max_length)), max_length
        )

        def compute_match_lengths(
            samples: np.ndarray, positions: np.ndarray
        ) -> np.ndarray:
            """Return the common prefix lengths of `query` at `positions` and the indexed text at `samples - 1`.

            Long matches are rare, so a short prefix is compared first.
            """
            matched = _count_leading_true(
                text_windows[samples, :_SHORT_MATCH_LENGTH]
                == query_windows[positions, :_SHORT_MATCH_LENGTH]
            )
            long_matches = np.flatnonzero(matched == _SHORT_MATCH_LENGTH)
            matched[long_matches] = _count_leading_true(
                text_windows[samples[long_matches]]
                == query_windows[positions[long_matches]]
            )
            return matched

        rows = np.zeros_like(lane_starts)
        lengths = np.zeros_like(lane_starts)
        match_lengths = np.empty(
            (_SYMBOLS_PER_LANE + max_length, len(lane_starts)), np.int32
        )
        for step in reversed(range(len(match_lengths))):
            symbols = padded_query[step::_SYMBOLS_PER_LANE][: len(lane_starts)]
            runs = self._runs_of(rows)
            rows += self._shifts[runs]
            lengths = np.minimum(lengths + 1, max_length)
            mismatched = np.flatnonzero(self._run_symbols[runs] != symbols)
            if len(mismatched):
                # After a mismatch, the best match is at the nearest end of the previous or next run of that symbol.
                prev_runs, next_runs = self._nearest_runs(
                    runs[mismatched], symbols[mismatched]
                )
                prev_lengths = compute_match_lengths(
                    self._last_samples[prev_runs], lane_starts[mismatched] + step
                )
                next_lengths = compute_match_lengths(
                    self._first_samples[next_runs], lane_starts[mismatched] + step
                )
                prev_run_rows = (
                    self._run_starts[prev_runs + 1] - 1 + self._shifts[prev_runs]
                )
                rows[mismatched] = np.where(
                    prev_lengths > next_lengths,
                    prev_run_rows,
                    self._run_starts[next_runs] + self._shifts[next_runs],
                )
                lengths[mismatched] = np.maximum(prev_lengths, next_lengths)
            match_lengths[step] = lengths
        return match_lengths[:_SYMBOLS_PER_LANE].T.ravel()[: len(query)]

    def repeats(self, min_length: int) -> np.ndarray:
        """Return the positions in the indexed text whose next `min_length` bytes also occur at an earlier position.

        A suffix shares its longest common prefix (LCP) with a neighbour in sorted order. At the first row of
        a run, the samples give both the suffix and its predecessor. From there, both advance through the text
        and the LCP decreases by one per position until the next sample.
        """
        positions = self._first_samples[1:]
        predecessors = self._last_samples[:-1]
        padded = np.pad(self._text, (0, min_length))
        for probe_offset in (min_length - 1, min_length // 2, min_length // 4):
            candidates = np.flatnonzero(
                padded[positions + probe_offset] == padded[predecessors + probe_offset]
            )
            positions = positions[candidates]
            predecessors = predecessors[candidates]
        samples = np.append(np.sort(self._first_samples), len(self._text))
        distance_to_next_sample = (
            samples[np.searchsorted(samples, positions, "right")] - positions
        )
        counts = np.clip(
            self._common_lengths(positions, predecessors) - min_length + 1,
            0,
            distance_to_next_sample,
        )
        return _non_min_chain_members(
            ranges(positions, counts), ranges(predecessors, counts)
        )

    def _runs_of(self, rows: np.ndarray) -> np.ndarray:
        word_idx = rows >> 6
        return (
            self._heads_before[word_idx]
            + np.bitwise_count(
                self._head_bits[word_idx] << (~rows & 63).view(np.uint64)
            )
            - 1
        )

    def _nearest_runs(
        self, runs: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest runs of `symbols` before and after `runs`, or an arbitrary run where none exists."""
        insertion_points = np.searchsorted(
            self._runs_by_symbol, symbols.astype(np.int64) << 32 | runs
        )
        return tuple(
            self._runs_by_symbol.take(idx, mode="clip") & (2**32 - 1)
            for idx in (insertion_points - 1, insertion_points)
        )

    def _common_lengths(
        self, left_starts: np.ndarray, right_starts: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length for each pair of positions, stopping at a separator."""
        blocks = sliding_window_view(np.pad(self._text, (0, 32)), 32)
        lengths = np.zeros(len(left_starts), np.int64)
        active = np.arange(len(left_starts))
        while len(active):
            left_blocks = blocks[left_starts[active] + lengths[active]]
            matched = _count_leading_true(
                (left_blocks == blocks[right_starts[active] + lengths[active]])
                & (left_blocks != SEPARATOR)
            )
            lengths[active] += matched
            active = active[matched == blocks.shape[1]]
        return lengths


def _count_leading_true(mask: np.ndarray) -> np.ndarray:
    first_false = mask.argmin(axis=1)
    return np.where(mask[:, 0] & (first_false == 0), mask.shape[1], first_false)


def _non_min_chain_members(positions: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """Link `positions` to their `neighbours` to form chains, and return all but the smallest member of each chain."""
    members, inverse = np.unique(np.append(positions, neighbours), return_inverse=True)
    parents = np.arange(len(members))
    parents[inverse[: len(positions)]] = inverse[len(positions) :]
    while (parents != parents[parents]).any():
        parents = parents[parents]
    return np.delete(members, np.unique(parents, return_index=True)[1])
