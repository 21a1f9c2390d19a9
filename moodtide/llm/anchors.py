"""Anchor fingerprints for grouping identical text windows without emitting a row per window.

A window's anchor is the minimum hash of its k-grams, where k is a quarter of the window length (winnowing:
Schleimer, Wilkerson and Aiken, SIGMOD 2003). Identical windows share an anchor, and adjacent windows
usually do too, so a text can be represented by a few *runs* of windows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from moodtide.llm import arrays

# Runs are split at multiples of this many bytes to bound their size in long texts.
SEGMENT_BYTES = 16_384

ANCHOR_RUNS_SCHEMA = (
    "array<struct<anchor: long, first: int, n_windows: int, recurs: boolean>>"
)


def find_anchor_runs(
    texts: pa.Array, window_size: int, symbol_bytes: int = 1
) -> pa.Array:
    """Return each text's runs: ``n_windows`` consecutive windows that share an ``anchor``, starting at symbol ``first``.

    A window has ``window_size`` symbols, and ``symbol_bytes`` must be 1 or 8.
    Two windows in the same run can only be identical if its anchor repeats within the run, as flagged by ``recurs``.
    """
    data, offsets = arrays.flatten_bytes(texts)
    offsets = offsets // symbol_bytes
    segment_size = SEGMENT_BYTES // symbol_bytes
    symbols_per_block = 8 // symbol_bytes
    n_windows = np.maximum(np.diff(offsets) - window_size + 1, 0)
    gram_size = max(window_size // 4, symbols_per_block)
    padded = np.concatenate([data, np.zeros(window_size * symbol_bytes, np.uint8)])
    blocks = arrays.eight_byte_windows(padded)[::symbol_bytes].copy()
    gram_hashes = arrays.mix64(
        _widen_windows(
            blocks,
            symbols_per_block,
            gram_size,
            lambda left, right: arrays.mix64(left) + right,
        )
    )
    anchors = _widen_windows(gram_hashes, 1, window_size - gram_size + 1, np.minimum)[
        : offsets[-1] + 1
    ]

    is_boundary = np.ones(len(anchors), bool)
    is_boundary[1:] = anchors[1:] != anchors[:-1]
    n_segments = -(-n_windows // segment_size)
    is_boundary[
        np.repeat(offsets[:-1], n_segments)
        + segment_size * arrays.concat_ranges(0, n_segments)
    ] = True
    is_boundary[offsets[:-1] + n_windows] = True
    boundaries = np.flatnonzero(is_boundary)

    # An anchor recurs if its k-gram leaves the sliding window but the run continues.
    recurs = np.zeros(len(boundaries), bool)
    recurrence_positions = np.flatnonzero(
        (gram_hashes[: offsets[-1]] == anchors[:-1]) & ~is_boundary[1:]
    )
    recurs[np.searchsorted(boundaries, recurrence_positions, side="right") - 1] = True

    text_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    run_starts = boundaries[:-1] - offsets[text_indices]
    valid_indices = np.flatnonzero(run_starts < n_windows[text_indices])
    runs = arrays.to_struct_array(
        anchor=anchors[boundaries[valid_indices]].view(np.int64),
        first=run_starts[valid_indices].astype(np.int32),
        n_windows=np.diff(boundaries)[valid_indices].astype(np.int32),
        recurs=recurs[valid_indices],
    )
    return arrays.to_list_array(
        runs, np.searchsorted(boundaries[valid_indices], offsets)
    )


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
