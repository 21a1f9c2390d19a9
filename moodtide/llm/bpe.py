"""Distributed byte-level BPE tokenization that encodes each distinct word once.

1. The pre-tokens, or *words*, of all texts are counted in a single shuffle, and each distinct word is encoded.
2. Rare words are exploded with their positions and joined to their token ids. Frequent words would skew that
   join, so they are broadcast in a size-limited lookup table, and each text stores only their indices (*slots*).
3. Each text's token ids are reassembled in position order from its slots and its rare words' ids.

Decoding looks up ids in a broadcast table of token bytes, which is only as large as the vocabulary.
"""

import base64
import heapq
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    floor,
    length,
    log2,
    posexplode,
    sort_array,
    struct,
)

from moodtide.llm import arrays, pretokens
from moodtide.llm.frames import keyed_texts, map_texts, materialize
from moodtide.operators.joins import lookup_join

FREQUENT_WORD_BYTES = 16 << 20
BYTES_PER_ENTRY = 8
# Words below this count are not hot keys, so they use the join even if the broadcast table has spare capacity.
MIN_FREQUENT_COUNT = 4

# Arrow rehashes the frequent words on every lookup, so lookups use larger chunks to amortize the cost.
LOOKUP_CHUNK_BYTES = 4 << 20
# Reassembly uses smaller chunks because packed slots expand to many times their size.
REASSEMBLY_CHUNK_BYTES = 1 << 18

RARE_WORD_SLOT = 0

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Read a ``.tiktoken`` file. Each line contains a Base64-encoded token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word by repeatedly merging adjacent parts that form a token, lowest rank first and leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Parts are indexed by start offset. An end of 0 marks a part that was merged into its left neighbour.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends[:-1]) if end]


def encode(
    docs: DataFrame, ranks: Ranks, frequent_word_bytes: int = FREQUENT_WORD_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each ``text``, matching tiktoken with ``pretokens.PATTERN``.

    Special tokens are not used. A null or empty text yields no ids. ``frequent_word_bytes`` limits the size of
    the broadcast table of frequent words and does not affect the result.
    """
    return _encode_documents(
        docs, ranks, frequent_word_bytes, lambda ids: {"ids": ids}, "ids array<int>"
    )


def decode_token_ids(ids: Column | str, ranks: Ranks) -> Column:
    """Decode a column of token ids to bytes. A null array decodes to empty bytes; an unknown id raises an error."""
    token_bytes = _broadcast_token_bytes(SparkSession.active(), ranks)

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, token_bytes.value)

    return arrow_udf(decode_lists, "binary")(ids)


def round_trip(
    docs: DataFrame, ranks: Ranks, frequent_word_bytes: int = FREQUENT_WORD_BYTES
) -> DataFrame:
    """Like :func:`encode`, but return ``packed_ids`` (little-endian uint32) and the bytes ``decoded`` from them.

    Decoding runs in the reassembly task, which needs half as many Python workers as two separate steps.
    """
    token_bytes = _broadcast_token_bytes(docs.sparkSession, ranks)

    def build_columns(ids: pa.Array) -> dict[str, pa.Array]:
        values, offsets = arrays.flatten_lists(ids)
        packed = arrays.to_binary_array(
            values.astype("<u4").view(np.uint8), 4 * offsets
        )
        return {"packed_ids": packed, "decoded": _decode(ids, token_bytes.value)}

    return _encode_documents(
        docs,
        ranks,
        frequent_word_bytes,
        build_columns,
        "packed_ids binary, decoded binary",
    )


def _encode_documents(
    docs: DataFrame,
    ranks: Ranks,
    frequent_word_bytes: int,
    build_columns: Callable,
    schema: str,
) -> DataFrame:
    """Encode documents and return ``doc_id`` plus the columns ``build_columns`` derives from each chunk's token ids."""
    sc = docs.sparkSession.sparkContext
    texts_df = keyed_texts(docs)
    char_classes = sc.broadcast(pretokens.character_classes())
    lexicon_df = materialize(
        _build_lexicon(texts_df, char_classes, sc.broadcast(ranks))
    )
    is_frequent = col("count") >= _find_frequency_cutoff(
        lexicon_df, frequent_word_bytes
    )
    frequent_table = (
        lexicon_df.filter(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    frequent_words, frequent_ids = (
        sc.broadcast(frequent_table[name].combine_chunks()) for name in ("word", "ids")
    )

    def lookup_slots(chunk: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        words, offsets = pretokens.split(chunk, char_classes.value)
        return (
            words,
            pc.index_in(words, frequent_words.value)
            .fill_null(RARE_WORD_SLOT - 1)
            .to_numpy()
            + 1,
            offsets,
        )

    def extract_rare_words(chunk: pa.Array) -> list[pa.Array]:
        words, slots, offsets = lookup_slots(chunk)
        rare_indices = np.flatnonzero(slots == RARE_WORD_SLOT)
        return [
            arrays.to_list_array(
                words.take(rare_indices), np.searchsorted(rare_indices, offsets)
            )
        ]

    def pack_slots(chunk: pa.Array) -> list[pa.Array]:
        return [_pack_varints(*lookup_slots(chunk)[1:])]

    rare_words_df = materialize(
        map_texts(
            texts_df, extract_rare_words, "words array<binary>", LOOKUP_CHUNK_BYTES
        )
    )
    occurrences_df = rare_words_df.select(
        "row", posexplode("words").alias("position", "word")
    )
    encoded_words_df = lookup_join(
        occurrences_df,
        lexicon_df.filter(~is_frequent).drop("count"),
        "word",
        spread_by="row",
    )
    # Deduplicate with collect_set, because duplicate input rows emit the same words more than once.
    ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
    rare_ids_df = materialize(
        encoded_words_df.groupBy("row").agg(ordered_ids.alias("rare_ids"))
    )

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches, REASSEMBLY_CHUNK_BYTES):
            ids = _reassemble_token_ids(
                chunk["text"], frequent_ids.value, chunk["rare_ids"].flatten()
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"]} | build_columns(ids))

    # A broadcast join would put the upstream and downstream steps in one task, requiring two Python workers.
    # A shuffle hash join holds only one partition's rare ids; a sort-merge join would also sort all its slots.
    slots_df = map_texts(texts_df, pack_slots, "text binary", LOOKUP_CHUNK_BYTES)
    joined_df = slots_df.join(rare_ids_df.hint("shuffle_hash"), "row", "left")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return joined_df.select("row.doc_id", "text", "rare_ids").mapInArrow(
        reassemble, f"doc_id {id_type}, {schema}"
    )


def _broadcast_token_bytes(spark: SparkSession, ranks: Ranks) -> Broadcast:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return spark.sparkContext.broadcast(
        pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
    )


def _decode(ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    values, offsets = arrays.flatten_lists(ids)
    tokens = token_bytes.take(
        pa.array(values, mask=(values < 0) | (values >= len(token_bytes)))
    )
    if tokens.null_count:
        raise ValueError("a token id is not in the vocabulary")
    data, token_offsets = arrays.flatten_bytes(tokens)
    return arrays.to_binary_array(data, token_offsets[offsets])


def _build_lexicon(
    texts_df: DataFrame, char_classes: Broadcast, ranks: Broadcast
) -> DataFrame:
    """Return each distinct ``word`` with its ``count`` and token ``ids``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [
                pretokens.split(chunk["text"], char_classes.value)[0]
                for chunk in arrays.iter_chunks([batch])
            ]
            yield pa.record_batch(
                pc.value_counts(pa.chunked_array(words, pa.binary())).flatten(),
                ["text", "count"],
            )

    def encode_words(words: pa.Array) -> tuple[pa.Array, list]:
        vocabulary = ranks.value
        return words, [encode_word(word, vocabulary) for word in words.to_pylist()]

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_words, "text binary, count long"
    )
    word_counts_df = partial_counts_df.groupBy("text").agg(
        F.sum("count").alias("count")
    )
    return map_texts(word_counts_df, encode_words, "word binary, ids array<int>")


def _find_frequency_cutoff(lexicon_df: DataFrame, max_bytes: int) -> float:
    """Find the lowest count at which all words at least that frequent fit in ``max_bytes``, in steps of about 20%."""
    entry_bytes = length("word") + 4 * F.size("ids") + BYTES_PER_ENTRY
    candidates_df = lexicon_df.filter(col("count") >= MIN_FREQUENT_COUNT)
    buckets_df = candidates_df.groupBy(floor(4 * log2("count"))).agg(
        F.min("count"), F.sum(entry_bytes)
    )
    cutoff = float("inf")
    for _, min_count, bucket_bytes in sorted(buckets_df.collect(), reverse=True):
        max_bytes -= bucket_bytes
        if max_bytes < 0:
            break
        cutoff = min_count
    return cutoff


def _pack_varints(slots: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each text's slots as varints (seven bits per byte, least significant first) to reduce shuffle size."""
    widths = np.ones(len(slots), np.uint8)
    for n_bits in range(7, 32, 7):
        widths += slots >= 1 << n_bits
    starts = arrays.lengths_to_offsets(widths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(slots):
        has_continuation = slots >= 0x80
        data[positions] = (
            slots.astype(np.uint8) & 0x7F | has_continuation.view(np.uint8) << 7
        )
        slots = slots[has_continuation] >> 7
        positions = positions[has_continuation] + 1
    return arrays.to_binary_array(data, starts[offsets])


def _unpack_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten_bytes(packed)
    starts = np.flatnonzero(np.append(True, data < 0x80))
    slots = np.zeros(len(starts) - 1, np.int64)
    pending = np.arange(len(slots))
    positions = starts[:-1]
    shift = 0
    while len(positions):
        byte_values = data[positions]
        slots[pending] |= (byte_values & 0x7F).astype(np.int64) << shift
        pending = pending[byte_values >= 0x80]
        positions = positions[byte_values >= 0x80] + 1
        shift = shift + 7
    return slots, np.searchsorted(starts, offsets)


def _reassemble_token_ids(
    packed_slots: pa.Array, frequent_ids: pa.Array, rare_ids: pa.Array
) -> pa.Array:
    """Reassemble each text's token ids from its packed slots. ``rare_ids`` must be ordered by word position."""
    slots, offsets = _unpack_varints(packed_slots)
    slots[slots == RARE_WORD_SLOT] = 1 + len(frequent_ids) + np.arange(len(rare_ids))
    ids_by_slot = pa.concat_arrays([frequent_ids, rare_ids.cast(frequent_ids.type)])
    ids, word_offsets = arrays.flatten_lists(ids_by_slot.take(slots - 1))
    return arrays.to_list_array(ids, word_offsets[offsets])
