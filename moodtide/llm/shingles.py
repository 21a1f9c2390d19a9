"""Word shingles represented as sets of 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodtide.llm import arrays

INCIDENCE_COLUMNS = 4096


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with per-text offsets.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``n_words``
    words yields a single shingle of all its words; a text with no words yields none.
    """
    data, offsets = arrays.flatten_bytes(pc.ascii_lower(texts))
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    word_hashes, offsets = arrays.hash_words(data, offsets, ~is_space)

    # Zero-pad between texts so that short texts still fill one shingle.
    lengths = np.diff(offsets)
    starts = offsets[:-1] + n_words * np.arange(len(texts))
    padded = np.zeros(len(word_hashes) + n_words * (len(texts) + 1), np.uint64)
    padded[arrays.concat_ranges(starts, lengths)] = word_hashes
    hashes = padded[:-n_words]
    for i in range(1, n_words):
        hashes = hashes * arrays.HASH_MULTIPLIER + padded[i : i - n_words]
    hashes = arrays.mix64(hashes).view(np.int64)

    counts = np.maximum(lengths - n_words + 1, lengths > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    )
    sets = [values[arrays.run_starts(values)] for values in sorted_hashes]
    return np.concatenate(sets), arrays.lengths_to_offsets(
        np.array([len(values) for values in sets])
    )


def intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the ``left`` and ``right`` sets.

    Each element found on both sides has a posting list. Matrix multiplication processes many lists at once.
    """
    (left_values, left_offsets), (right_values, right_offsets) = arrays.flatten_lists(
        left
    ), arrays.flatten_lists(right)
    counts = np.zeros((len(left), len(right)), np.int64)
    if not len(left_values) or not len(right_values):
        return counts
    elements, element_ids = np.unique(
        np.concatenate([left_values, right_values]), return_inverse=True
    )
    set_ids = np.concatenate(
        [
            arrays.parent_indices(left_offsets),
            len(left) + arrays.parent_indices(right_offsets),
        ]
    )
    n_left, n_right = (
        np.bincount(side, minlength=len(elements))
        for side in np.split(element_ids, [len(left_values)])
    )
    order = np.argsort(element_ids, kind="stable")
    element_ids, set_ids, n_pairs = element_ids[order], set_ids[order], n_left * n_right

    # Most posting lists contain exactly one set from each side and need no column in the incidence matrix.
    single_pairs = set_ids[n_pairs[element_ids] == 1]
    np.add.at(counts, (single_pairs[0::2], single_pairs[1::2] - len(left)), 1)

    is_multi_pair = n_pairs > 1
    columns = (np.cumsum(is_multi_pair) - 1)[element_ids[is_multi_pair[element_ids]]]
    set_ids = set_ids[is_multi_pair[element_ids]]
    for first_column in range(0, is_multi_pair.sum(), INCIDENCE_COLUMNS):
        start, end = np.searchsorted(
            columns, [first_column, first_column + INCIDENCE_COLUMNS]
        )
        incidence = np.zeros(
            (len(left) + len(right), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - first_column] = 1
        counts += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return counts
