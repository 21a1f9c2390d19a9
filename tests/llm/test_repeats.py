"""Test repeated passage removal against brute-force sliding window counts."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodtide.llm import anchors, arrays, queries
from moodtide.llm.repeats import remove_repeats
from moodtide.llm.run_length_index import RunLengthIndex, concat_symbols
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    replace_random_words,
    make_records_with_duplicates,
    generate_text,
    table,
)

small_alphabet_texts = st.lists(
    st.text("ab\x00", max_size=40).map(str.encode), min_size=1, max_size=5
)


def brute_force_repeated_windows(records, length):
    texts = [(text or "").encode() for _, text in records]
    counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(records, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                repeat_mask[i : i + length] = b"\x01" * length
        deduplicated = b"".join(
            text[run.start() : run.end()] for run in re.finditer(b"\x00+", repeat_mask)
        )
        yield doc_id, len(text), len(text) - len(deduplicated), [
            run.span() for run in re.finditer(b"\x01+", repeat_mask)
        ], deduplicated


def brute_force_repeated_passages(records, length):
    texts = [tuple((text or "").encode().split()) for _, text in records]
    counts = Counter(
        hash(words[i : i + length])
        for words in texts
        for i in range(len(words) - length + 1)
    )
    for words in texts:
        repeat_mask = bytearray(len(words))
        for i in range(len(words) - length + 1):
            if counts[hash(words[i : i + length])] > 1:
                repeat_mask[i : i + length] = b"\x01" * length
        yield [run.span() for run in re.finditer(b"\x01+", repeat_mask)]


def make_adversarial_texts(length):
    passage = generate_text(1, 200)
    long_text = generate_text(2, 8000)
    rng = random.Random(3)
    return make_records_with_duplicates(
        [
            *EDGE_CASE_TEXTS,
            *(
                f"{delimiter}{generate_text(4 + delta, 200)[: length + delta]}{delimiter}"
                for delta in (-1, 0, 1)
                for delimiter in "<>"
            ),
            *(
                f"{generate_text(10 + n, n)} {passage[n:]} {generate_text(50 + n, 30)}"
                for n in range(80)
            ),
            *("".join(rng.choices("ab", [20, 1], k=length * 2)) for _ in range(10)),
            generate_text(6, 100)[:length] + generate_text(7, 100)[:length],
            f"{generate_text(6, 100)}|{generate_text(7, 100)}",
            generate_text(8, 100)[: length // 2],
            generate_text(8, 100)[length // 2 :],
            generate_text(8, 100),
            f"{generate_text(9, 90)} 한 {generate_text(9, 90)}",
            "q" * length,
            "z" * (length + 1),
            "tic tac " * 5000,
            long_text,
            replace_random_words(long_text, 40, 1),
            generate_text(99, 120),
        ]
    )


@pytest.mark.parametrize(
    ("length", "max_group_bytes"), [(400, 2 << 20), (400, 3000), (21, 2 << 20)]
)
def test_removed_bytes_match_brute_force(spark, no_broadcasts, length, max_group_bytes):
    records = make_adversarial_texts(length)
    result = remove_repeats(table(spark, records), length, max_group_bytes)
    assert to_multiset(result) == to_multiset(
        list(brute_force_repeated_windows(records, length))
    )


@pytest.mark.parametrize(("n_words", "max_group_bytes"), [(51, 2 << 20), (5, 3000)])
def test_repeated_word_spans_match_brute_force(
    spark, no_broadcasts, n_words, max_group_bytes
):
    boundary_cases = [
        f"{delimiter} {generate_text(200 + delta, n_words + delta)} {delimiter}"
        for delta in (-1, 0, 1)
        for delimiter in "<>"
    ]
    format_variants = [
        generate_text(210, n_words),
        generate_text(210, n_words).replace(" ", " \r\n\t"),
        generate_text(210, n_words).upper(),
    ]
    records = make_adversarial_texts(400) + make_records_with_duplicates(
        [*boundary_cases, *format_variants, generate_text(211, n_words - 1)]
    )
    expected = [
        (*row, passages)
        for row, passages in zip(
            brute_force_repeated_windows(records, 400),
            brute_force_repeated_passages(records, n_words),
        )
    ]
    assert to_multiset(
        remove_repeats(table(spark, records), 400, max_group_bytes, n_words)
    ) == to_multiset(expected)


def test_report_counts_but_keeps_passages_below_byte_threshold(spark, tmp_path):
    at_min_words = " ".join(f"a{n}" for n in range(51))
    below_min_words = " ".join(f"b{n}" for n in range(50))
    texts = [
        f"one {at_min_words} two",
        f"three {at_min_words}",
        f"four {below_min_words} five",
        f"six {below_min_words}",
        generate_text(1, 200),
        None,
    ]
    table(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = queries.repeated_passages(spark, str(tmp_path))
    expected = [
        (0, 0, 1, 51),
        (1, 0, 1, 51),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (4, 0, 0, 0),
        (5, 0, 0, 0),
    ]
    assert to_multiset(
        report.select("doc_id", "n_removed", "n_passages", "n_passage_words")
    ) == to_multiset(expected)


def test_report_matches_brute_force(spark, data_dir, records_of):
    records = records_of("documents", "doc_id", "text")
    passage_stats = [
        (len(spans), sum(end - start for start, end in spans))
        for spans in brute_force_repeated_passages(records, 51)
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
            *stats,
        )
        for (doc_id, n_bytes, n_removed, spans, deduplicated), stats in zip(
            brute_force_repeated_windows(records, 400), passage_stats
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, data_dir)) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(table(spark, [])).collect() == []
    assert remove_repeats(table(spark, []), min_words=51).collect() == []


@settings(max_examples=300)
@given(small_alphabet_texts)
def test_index_stores_bwt_and_finds_longest_matches(texts):
    text, _ = concat_symbols(*arrays.flatten_bytes(pa.array(texts)))
    index = RunLengthIndex.build(text)
    symbols = text.tolist()
    positions = range(len(symbols))
    expected_bwt = [
        symbols[pos - 1] for pos in sorted(positions, key=lambda pos: symbols[pos:])
    ]
    assert index.symbols.repeat(index.lengths).tolist() == expected_bwt

    def common_prefix_length(left, right):
        return next(
            n for n, (a, b) in enumerate(zip(symbols[left:], symbols[right:])) if a != b
        )

    expected_lengths = [
        max(
            common_prefix_length(pos, other_pos)
            for other_pos in positions
            if other_pos != pos
        )
        for pos in positions
    ]
    assert index.matching_statistics(text).tolist() == expected_lengths


def test_index_size_is_nearly_constant_with_duplicates():
    single_copy, many_copies = (
        concat_symbols(*arrays.flatten_bytes(pa.array([generate_text(1, 500)] * n)))[0]
        for n in (1, 50)
    )
    assert (
        len(RunLengthIndex.build(many_copies).symbols)
        <= len(RunLengthIndex.build(single_copy).symbols) + 4
    )


@settings(max_examples=300)
@given(small_alphabet_texts, st.integers(8, 14))
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(texts, length):
    last_run_by_window = {}
    for text_index, (text, runs) in enumerate(
        zip(texts, anchors.find_anchor_runs(pa.array(texts), length).to_pylist())
    ):
        starts = [
            (pos, run)
            for run in runs
            for pos in range(run["first"], run["first"] + run["n_windows"])
        ]
        assert [pos for pos, _ in starts] == list(range(len(text) - length + 1))
        for pos, run in starts:
            if (window := text[pos : pos + length]) in last_run_by_window:
                assert last_run_by_window[window][1]["anchor"] == run["anchor"] and (
                    run["recurs"] or last_run_by_window[window] != (text_index, run)
                )
            last_run_by_window[window] = text_index, run
