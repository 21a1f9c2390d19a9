"""Tests for token counting against the tokenizer libraries, and for the token count cache."""

import pytest
from pyspark.sql.functions import col, trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from moodtide.llm import queries
from moodtide.llm.queries import TOKENIZER_FILE, tokenizer_file
from moodtide.llm.token_counts import count_tokens
from moodtide.sources.tables import Table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_records_with_duplicates,
    generate_text,
    table,
)
from tests.support import Stopped, inject_commit_failure

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a <|endoftext|> b<|endoftext|>  c <s>",
    "it 's\u00a0 so \n  it's  ",
    generate_text(1, 5000),
    generate_text(2, 9),
]


def reference_token_counts(tokenizer_name, records):
    if tokenizer_name.endswith(".model"):
        encode = SentencePieceProcessor(
            model_file=tokenizer_file(tokenizer_name)
        ).encode
    else:
        tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))

        def encode(text):
            return tokenizer.encode(text, add_special_tokens=False)

    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in records
    ]


def test_counts_match_each_tokenizer_library_with_shared_cache(
    spark, output, no_broadcasts
):
    records = make_records_with_duplicates(TEXTS)
    for tokenizer_name in (TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"):
        counts_df = count_tokens(
            table(spark, records), tokenizer_file(tokenizer_name), output
        )
        assert to_multiset(counts_df) == to_multiset(
            reference_token_counts(tokenizer_name, records)
        )


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, output, monkeypatch
):
    def get_token_counts(*texts):
        counts_df = count_tokens(
            table(spark, list(enumerate(texts))), tokenizer_file(TOKENIZER_FILE), output
        )
        return [row.n_tokens for row in counts_df.orderBy("doc_id").collect()]

    cache = Table(spark, output, "tokenizer")
    assert (
        get_token_counts("one", "one", "one two") == [1, 1, 2]
        and cache.read().count() == 2
    )
    # Overwrite the cache with impossible counts to verify that cache hits are not re-encoded.
    cache.replace(cache.read().withColumn("n_tokens", col("n_tokens") + 100))
    folders_before = cache.live_folders()
    assert (
        get_token_counts("one two") == [102] and cache.live_folders() == folders_before
    )

    inject_commit_failure(monkeypatch, "output")
    with pytest.raises(Stopped):
        get_token_counts("a b c")
    assert (
        get_token_counts("a b c", "one", "a b c", None, "") == [3, 101, 3, 0, 0]
        and cache.read().count() == 4
    )


def test_texts_equal_after_normalisation_share_cache_entry(spark, output):
    docs_df = table(spark, [(1, " Hello "), (2, "Hello")])
    assert to_multiset(
        count_tokens(docs_df, tokenizer_file(TOKENIZER_FILE), output, trim)
    ) == to_multiset([(1, 5, 1), (2, 5, 1)])
    assert Table(spark, output).read().count() == 1


def test_report_flags_texts_exceeding_context_length(spark, data_dir, records_of):
    expected_counts = reference_token_counts(
        TOKENIZER_FILE, records_of("documents", "doc_id", "text")
    )
    assert to_multiset(queries.token_counts(spark, data_dir)) == to_multiset(
        [(*row, row[2] > 1024) for row in expected_counts]
    )


def test_empty_input_returns_no_rows(spark, output):
    assert (
        count_tokens(table(spark, []), tokenizer_file(TOKENIZER_FILE), output).collect()
        == []
    )
