"""Vectorised pre-tokenization of text batches for byte-level BPE."""

import sys

import numpy as np
import pyarrow as pa
import tiktoken

from moodtide.llm import arrays

# The pre-tokenization pattern of GPT-2-style vocabularies. `split` reproduces its matches exactly.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

OTHER, LETTER, NUMBER, SPACE = range(4)


def character_classes() -> np.ndarray:
    """Return the class of every code point according to tiktoken, whose Unicode version may differ from Python's."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([value]): value for value in range(256)}
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for class_id, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        matcher = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[code_points(bytes(matcher.encode_ordinary(characters)))] = class_id
    return classes


def code_points(utf8: bytes) -> np.ndarray:
    """Decode UTF-8 into code points, mapping each invalid byte to one surrogate."""
    return np.frombuffer(
        utf8.decode(errors="surrogateescape").encode("utf-32-le", "surrogatepass"),
        "<u4",
    )


def byte_classes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    class_ids = classes[:256][data]
    non_ascii = np.flatnonzero(data >= 0x80)
    points = code_points(data[non_ascii].tobytes())
    widths = np.where(
        (points >= 0xD800) & (points < 0xE000),
        1,
        2 + (points >= 0x800) + (points >= 0x10000),
    )
    class_ids[non_ascii] = np.repeat(classes[points], widths)
    return class_ids


def split(texts: pa.Array, classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return all pre-tokens as a flat binary array, with each text's offsets into it."""
    data, offsets = arrays.flatten_bytes(texts)
    class_ids = byte_classes(data, classes)
    is_text_start = np.zeros(len(data) + 3, bool)
    is_text_start[offsets] = True
    is_token_start = is_text_start[:-2].copy()
    is_token_start[1:-1] |= class_ids[1:] != class_ids[:-1]

    # The last whitespace character before non-whitespace is its own pre-token, but a plain space prefixes the next.
    is_space = class_ids == SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_start[1 : len(data)]
    )
    is_token_start[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces = last_spaces - is_continuation_byte
    is_token_start[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_token_start[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for i in range(1, len(contraction)):
            matches = matches[~is_text_start[matches + i]]
            matches = matches[data[matches + i] == contraction[i]]
        is_token_start[matches + 1], is_token_start[matches + len(contraction)] = (
            False,
            True,
        )

    starts = np.flatnonzero(is_token_start)
    return arrays.to_binary_array(data, starts), np.searchsorted(starts, offsets)
