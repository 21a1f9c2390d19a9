"""A run-length compressed Burrows-Wheeler transform (BWT) of one shard's texts, sampled at run boundaries.

This is the r-index of Gagie, Navarro and Prezza (JACM 2020). Its size is proportional to the number of BWT
runs, which barely grows when text is repeated.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from moodtide.llm import arrays

# Bytes or word IDs map to symbols starting at 2. SEPARATOR follows each text, and END terminates the sequence.
END = 0
SEPARATOR = 1
FIRST_BYTE = 2
SYMBOL_BITS = 9
SYMBOLS_PER_STEP = 1 << 21
MAX_COMPARISON_WIDTH = 1024


@dataclass(frozen=True)
class RunLengthIndex:
    """The symbol, length, and first and last suffix array values of each BWT run."""

    symbols: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray

    @classmethod
    def build(cls, text: np.ndarray) -> "RunLengthIndex":
        suffixes = build_suffix_array(text)
        bwt = text[suffixes - 1]
        starts = arrays.run_starts(bwt)
        lengths = np.diff(starts, append=len(text))
        return cls(
            bwt[starts], lengths, suffixes[starts], suffixes[starts + lengths - 1]
        )

    def matching_statistics(self, text: np.ndarray) -> np.ndarray:
        """Return, for each position of the indexed text, the length of its longest match starting elsewhere.

        The longest match is with an adjacent suffix in sorted order. Suffixes are compared only at run
        boundaries. Between these samples, the match length decreases by one per text position.
        """
        boundary_lcp = _common_prefix_lengths(
            text, self.last_suffixes[:-1], self.first_suffixes[1:]
        )
        match_ends = np.zeros(self.lengths.sum(), np.int32)
        for samples in (self.last_suffixes[:-1], self.first_suffixes[1:]):
            match_ends[samples] = np.maximum(
                match_ends[samples], samples + boundary_lcp
            )
        return np.maximum(
            np.maximum.accumulate(match_ends) - np.arange(len(text), dtype=np.int32), 0
        )


def concat_symbols(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts into one symbol sequence for indexing, and return it with offsets that include separators."""
    text = np.insert(
        data.astype(np.promote_types(data.dtype, np.uint16)) + FIRST_BYTE,
        offsets[1:],
        SEPARATOR,
    )
    return np.append(text, np.uint16(END)), offsets + np.arange(len(offsets))


def find_repeated_spans(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of spans whose ``window_size``-symbol windows all occur at least twice."""
    text, offsets = concat_symbols(data, offsets)
    is_repeated = RunLengthIndex.build(text).matching_statistics(text) >= window_size
    n_partial_windows = np.minimum(np.diff(offsets), window_size)
    is_repeated[
        arrays.concat_ranges(offsets[1:] - n_partial_windows, n_partial_windows)
    ] = False
    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    return (
        text_indices,
        starts - offsets[text_indices],
        stops - offsets[text_indices] + window_size - 1,
    )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    symbol_bits = max(SYMBOL_BITS, int(text.max()).bit_length())
    prefix_length = 63 // symbol_bits
    padded = np.concatenate([text, np.zeros(prefix_length, text.dtype)])
    keys = np.zeros(len(text), np.int64)
    for i in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[i : i - prefix_length]

    suffixes = np.arange(len(text), dtype=np.int32)
    tied_indices = np.arange(len(text), dtype=np.int32)
    ranks = np.empty(len(text), np.int32)
    order = np.argsort(keys)
    while len(tied_indices):
        keys = keys[order]
        sorted_suffixes = suffixes[tied_indices[order]]
        is_group_start = np.ones(len(tied_indices) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        new_ranks = np.maximum.accumulate(tied_indices * is_group_start[:-1])
        suffixes[tied_indices], ranks[sorted_suffixes] = sorted_suffixes, new_ranks

        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied_indices = tied_indices[still_tied]
        keys = new_ranks[still_tied].astype(np.int64) << 32
        keys |= ranks[sorted_suffixes[still_tied] + prefix_length]
        # The keys are now nearly sorted, which the stable sort takes advantage of.
        order = np.argsort(keys, kind="stable")
        prefix_length = 2 * prefix_length
    return suffixes


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of distinct suffix positions."""
    padded = np.concatenate([text, np.zeros(MAX_COMPARISON_WIDTH, text.dtype)])
    lengths = np.zeros(len(left), np.int32)
    active_pairs = np.arange(len(left))
    width = 4
    while len(active_pairs):
        width = min(
            2 * width,
            MAX_COMPARISON_WIDTH,
            max(4, SYMBOLS_PER_STEP // len(active_pairs)),
        )
        windows = sliding_window_view(padded, width)
        n_matched = lengths[active_pairs]
        mismatches = (
            windows[left[active_pairs] + n_matched]
            != windows[right[active_pairs] + n_matched]
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active_pairs] += np.where(
            has_mismatch, mismatches.argmax(axis=1), width
        ).astype(np.int32)
        active_pairs = active_pairs[~has_mismatch]
    return lengths
