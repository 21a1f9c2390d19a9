"""Exact substring deduplication using one run-length index per shard.

1. Deduplicate identical texts. Duplicates that meet the minimum length are marked as repeated in full.
2. Filter out runs of windows with a unique anchor. They cannot repeat, so they need not be shuffled.
3. Partition the remaining runs into shards so that identical windows are co-located. Each shard builds a
   run-length compressed Burrows-Wheeler index, streams its matching statistics and marks the long matches.
4. Join the marked spans back to their documents, then merge and remove them.

The search operates on fixed-width symbols: bytes or, for passages measured in words, word hashes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    inline,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from moodtide.llm import arrays
from moodtide.llm.anchors import ANCHOR_RUNS_SCHEMA, SEGMENT_BYTES, find_anchor_runs
from moodtide.llm.components import deduplicate_by_digest
from moodtide.llm.frames import map_texts, text_or_empty, materialize
from moodtide.llm.run_length_index import find_repeated_spans
from moodtide.operators.joins import lookup_join, build_key_prefilter

MIN_BYTES = 400
WORD_BYTES = 8
SHARD_BYTES = 1 << 17
MAX_GROUP_BYTES = 2 << 20

# If an anchor has at most this many runs, they are grouped with their neighbouring runs to keep segments contiguous.
SMALL_RUN_COUNT = 64

_MARKS_SCHEMA = "digest binary, start long, end long"
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_RESULT_SCHEMA = f"n_bytes long, n_removed long, spans {_SPANS_SCHEMA}, kept binary"


def remove_repeats(
    docs_df: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_group_bytes: int = MAX_GROUP_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove from each ``text`` every substring of at least ``min_bytes`` UTF-8 bytes that also occurs elsewhere.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes, which
    may end mid-character. All occurrences are removed, including those within one document or in duplicate rows.
    Matches never cross document boundaries. Nothing is removed from null, empty or shorter texts.

    A repeated passage of many short words can fall below the byte threshold. If ``min_words`` is set, a second
    search adds a ``passages`` column: the maximal spans, as zero-based word offsets, covered by repeated
    sequences of that many words. Words are split on ASCII whitespace and compared by 64-bit hash. This search
    does not affect what is removed.

    Anchor groups with more than ``max_group_bytes`` of text are too large for a shard and fall back to counting
    individual windows. The setting therefore bounds per-task memory without changing the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be at least 1")
    content = text_or_empty().cast("binary")
    texts_df = docs_df.select(
        "doc_id", _digest(content).alias("digest"), content.alias("text")
    )
    marks_df = _find_repeats(texts_df, min_bytes, 1, max_group_bytes)
    output_schema = (
        f"doc_id {docs_df.schema['doc_id'].dataType.simpleString()}, {_RESULT_SCHEMA}"
    )
    if min_words is not None:
        word_marks_df = _find_repeats(
            texts_df, min_words, WORD_BYTES, max_group_bytes
        ).withColumnRenamed("marks", "word_marks")
        marks_df, output_schema = (
            marks_df.unionByName(word_marks_df, allowMissingColumns=True),
            f"{output_schema}, passages {_SPANS_SCHEMA}",
        )
    agg_exprs = (
        sort_array(collect_list(name)).alias(name)
        for name in marks_df.drop("digest").columns
    )
    grouped_marks_df = materialize(marks_df.groupBy("digest").agg(*agg_exprs))

    may_have_repeats = build_key_prefilter(grouped_marks_df, "digest")
    joined_df = lookup_join(
        texts_df.filter(may_have_repeats),
        grouped_marks_df,
        "digest",
        spread_by="doc_id",
        how="left",
    )
    combined_df = joined_df.unionByName(
        texts_df.filter(~may_have_repeats), allowMissingColumns=True
    )
    return combined_df.drop("digest").mapInArrow(_remove_marked_spans, output_schema)


def _digest(content: Column) -> Column:
    return substring(unhex(sha2(content, 256)), 1, 16)


def _encode_word_hashes(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.flatten_bytes(texts)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    hashes, offsets = arrays.hash_words(data, offsets, ~is_space)
    return arrays.to_binary_array(hashes.view(np.uint8), WORD_BYTES * offsets)


def _find_repeats(
    texts_df: DataFrame, window_size: int, symbol_bytes: int, max_group_bytes: int
) -> DataFrame:
    """Return a ``digest`` and ``marks`` row per span, together covering all repeated ``window_size``-symbol windows."""

    def compute_lengths_and_runs(chunk: pa.Array) -> list:
        symbols = chunk if symbol_bytes == 1 else _encode_word_hashes(chunk)
        return [
            np.diff(arrays.flatten_bytes(symbols)[1]) // symbol_bytes,
            find_anchor_runs(symbols, window_size, symbol_bytes),
        ]

    with_runs_df = map_texts(
        texts_df.filter(length("text") >= window_size),
        compute_lengths_and_runs,
        f"n_symbols long, runs {ANCHOR_RUNS_SCHEMA}",
    )
    distinct_df = deduplicate_by_digest(
        with_runs_df.filter(col("n_symbols") >= window_size),
        "doc_id",
        "n_symbols",
        "runs",
    )

    duplicates_df = distinct_df.filter("copies > 1").select(
        "digest", lit(0).alias("start"), col("n_symbols").alias("end")
    )
    segments_df = materialize(
        _find_candidate_segments(texts_df, distinct_df, window_size, symbol_bytes)
    )
    marks_df = duplicates_df.unionByName(
        _mark_repeats(segments_df, window_size, symbol_bytes, max_group_bytes)
    )
    return marks_df.select("digest", struct("start", "end").alias("marks"))


def _find_candidate_segments(
    texts_df: DataFrame, distinct_df: DataFrame, window_size: int, symbol_bytes: int
) -> DataFrame:
    """Return segments of the distinct texts that may repeat: ``digest``, ``start``, ``text`` and the ``group`` key.

    Every window with a shared anchor belongs to exactly one segment, and identical windows share a group.
    """
    block_index = floor(col("first") / (SEGMENT_BYTES // symbol_bytes))
    runs_df = distinct_df.select("node", inline("runs")).withColumn(
        "stretch", block_index
    )
    n_runs = F.sum(1 + col("recurs").cast("int"))
    min_block_hash = F.min(xxhash64("node", "stretch"))
    anchors_df = (
        runs_df.groupBy("anchor")
        .agg(n_runs.alias("n_runs"), min_block_hash.alias("hub"))
        .filter("n_runs > 1")
    )
    group_key = when(col("n_runs") <= SMALL_RUN_COUNT, col("hub")).otherwise(
        col("anchor")
    )
    keyed_runs_df = lookup_join(
        runs_df,
        materialize(anchors_df.select("anchor", group_key.alias("group"))),
        "anchor",
        spread_by="node",
    )

    end = col("first") + col("n_windows") + window_size - 1
    span = struct(
        col("first").alias("start"),
        end.alias("end"),
        struct("group", "stretch").alias("route"),
    )
    spans_df = keyed_runs_df.groupBy("node").agg(
        sort_array(collect_list(span)).alias("spans")
    )

    def has_boundary_after(position: Column) -> Column:
        current_span = get("spans", position)
        next_span = get("spans", position + 1)
        return ~current_span["route"].eqNullSafe(next_span["route"]) | (
            current_span["end"] < next_span["start"]
        )

    first_spans = F.filter("spans", lambda _, i: has_boundary_after(i - 1))
    last_spans = F.filter("spans", lambda _, i: has_boundary_after(i))
    merged_spans = zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )
    candidates_df = materialize(
        spans_df.join(distinct_df.select("node", "digest"), "node").select(
            "digest", merged_spans.alias("pieces")
        )
    )

    sources_df = (
        texts_df.drop("doc_id")
        .filter(build_key_prefilter(candidates_df, "digest"))
        .dropDuplicates(["digest"])
        .join(candidates_df, "digest")
    )
    if symbol_bytes != 1:
        sources_df = map_texts(
            sources_df, lambda chunk: [_encode_word_hashes(chunk)], "text binary"
        )

    def extract_segment(segment: Column) -> Column:
        start_byte = segment["start"] * symbol_bytes
        end_byte = segment["end"] * symbol_bytes
        content = col("text").substr(start_byte + 1, end_byte - start_byte)
        return struct(
            segment["route"]["group"].alias("group"),
            segment["start"].alias("start"),
            content.alias("text"),
        )

    return sources_df.select("digest", inline(transform("pieces", extract_segment)))


def _mark_repeats(
    segments_df: DataFrame, window_size: int, symbol_bytes: int, max_group_bytes: int
) -> DataFrame:
    group_sizes_df = materialize(
        segments_df.groupBy("group").agg(F.sum(length("text")).alias("n_bytes"))
    )
    total_bytes, largest_group_bytes = (
        group_sizes_df.agg(F.sum("n_bytes"), F.max("n_bytes")).fillna(0).first()
    )
    oversized_groups_df = group_sizes_df.filter(
        col("n_bytes") > max_group_bytes
    ).select("group")

    def mark_by_index(df: DataFrame) -> DataFrame:
        sharded_df = df.withColumn(
            "shard",
            pmod(xxhash64("group"), lit(math.ceil(total_bytes / SHARD_BYTES) or 1)),
        )
        return sharded_df.groupBy("shard").applyInArrow(
            lambda shard: _search_shard(shard, window_size, symbol_bytes), _MARKS_SCHEMA
        )

    if largest_group_bytes <= max_group_bytes:
        return mark_by_index(segments_df)
    join_oversized = partial(
        lookup_join, segments_df, materialize(oversized_groups_df), "group", "digest"
    )
    return mark_by_index(join_oversized("left_anti")).unionByName(
        _mark_repeats_by_count(join_oversized("left_semi"), window_size, symbol_bytes)
    )


def _search_shard(segments: pa.Table, window_size: int, symbol_bytes: int) -> pa.Table:
    data, offsets = arrays.flatten_bytes(segments["text"].combine_chunks())
    symbols = (
        data
        if symbol_bytes == 1
        else np.unique(data.view(np.uint64), return_inverse=True)[1].astype(np.int32)
    )
    segment_indices, starts, ends = find_repeated_spans(
        symbols, offsets // symbol_bytes, window_size
    )
    segment_starts = segments["start"].to_numpy()[segment_indices]
    return pa.table(
        {
            "digest": segments["digest"].take(segment_indices),
            "start": starts + segment_starts,
            "end": ends + segment_starts,
        }
    )


def _mark_repeats_by_count(
    segments_df: DataFrame, window_size: int, symbol_bytes: int
) -> DataFrame:
    """Mark repeats by counting window digests, so that no task has to load an entire group."""
    window_offset = explode(
        sequence(lit(0), expr(f"length(text) DIV {symbol_bytes}") - window_size)
    ).alias("step")
    content = col("text").substr(
        col("step") * symbol_bytes + 1, lit(window_size * symbol_bytes)
    )
    window_digest = _digest(content).alias("window")
    start = (col("start") + col("step")).cast("long").alias("start")
    windows_df = segments_df.select("*", window_offset).select(
        "digest", start, window_digest
    )
    repeated_df = materialize(
        windows_df.groupBy("window").count().filter("count > 1").select("window")
    )
    matches_df = lookup_join(
        windows_df,
        repeated_df,
        "window",
        spread_by=struct("digest", "start"),
        how="left_semi",
    )
    return matches_df.select(
        "digest", "start", (col("start") + window_size).alias("end")
    )


def _merge_spans(
    marks: pa.Array, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Merge each text's sorted ``marks`` where they overlap or are adjacent.

    Returns the span lists per text, plus flat start and end arrays shifted by ``offsets``.
    """
    text_indices = arrays.parent_indices(
        arrays.lengths_to_offsets(marks.value_lengths().fill_null(0).to_numpy())
    )
    starts, ends = (
        marks.flatten().field(name).to_numpy() + offsets[text_indices]
        for name in ("start", "end")
    )
    running_max_end = np.maximum.accumulate(ends)
    is_span_start = np.ones(len(starts) + 1, bool)
    is_span_start[1:-1] = (starts[1:] > running_max_end[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    starts, ends, text_indices = (
        starts[is_span_start[:-1]],
        running_max_end[is_span_start[1:]],
        text_indices[is_span_start[:-1]],
    )
    spans = arrays.to_struct_array(
        start=starts - offsets[text_indices], end=ends - offsets[text_indices]
    )
    return (
        arrays.to_list_array(
            spans, np.searchsorted(text_indices, np.arange(len(offsets)))
        ),
        starts,
        ends,
    )


def _remove_marked_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the bytes covered by each text's ``marks`` and merge any ``word_marks`` into ``passages``."""
    for chunk in arrays.iter_chunks(batches):
        data, offsets = arrays.flatten_bytes(chunk["text"])
        spans, starts, ends = _merge_spans(chunk["marks"], offsets)
        cumulative_removed = arrays.lengths_to_offsets(ends - starts)[
            spans.offsets.to_numpy()
        ]
        remaining_bytes = (
            np.delete(data, arrays.concat_ranges(starts, ends - starts))
            if len(starts)
            else data
        )
        columns = {
            "doc_id": chunk["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(cumulative_removed),
            "spans": spans,
            "kept": arrays.to_binary_array(
                remaining_bytes, offsets - cumulative_removed
            ),
        }
        if "word_marks" in chunk.column_names:
            # No text has more words than bytes, so byte offsets also keep word spans of different texts disjoint.
            columns["passages"] = _merge_spans(chunk["word_marks"], offsets)[0]
        yield pa.record_batch(columns)
