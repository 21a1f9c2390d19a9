"""Vectorised operations on Arrow batches, for UDFs that run on executors."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from moodtide.functions.text import TOKEN_SEPARATOR_PATTERN


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def row_numbers(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return pc.list_parent_indices(lists).to_numpy()


def split_tokens(texts: pa.Array, max_tokens: int | None) -> pa.Array:
    """Split each text into tokens. A text that ends with a separator gets a trailing empty token."""
    # Prepend a space so that every split starts with an empty string and the tokens begin at index 1.
    padded = pc.binary_replace_slice(texts.fill_null(""), 0, 0, " ")
    end = None if max_tokens is None else 1 + max_tokens
    return pc.list_slice(
        pc.split_pattern_regex(padded, TOKEN_SEPARATOR_PATTERN, max_splits=end), 1, end
    )


def token_ids(token_lists: pa.Array, vocabulary: pd.Index) -> np.ndarray:
    """Return the vocabulary index of each token in the flattened lists, or -1 if it is out of vocabulary."""
    encoded = token_lists.flatten().dictionary_encode()
    vocabulary_ids = vocabulary.get_indexer(
        encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    return vocabulary_ids[encoded.indices.to_numpy()]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
