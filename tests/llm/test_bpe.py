"""Test byte-level BPE encoding against tiktoken, and the encode/decode round trip."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from moodtide.llm import bpe, pretokens, queries
from moodtide.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_records_with_duplicates,
    generate_text,
    table,
)

TEXT_FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    "v",
    "e",
    " ",
    " ",
    "\n",
    "\u00a0",
    "\u3000",
    "\x85",
    "\x1c",
    "é",
    "7",
    "²",
    "!",
    "😀",
]
edge_case_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(queries.tokenizer_file(queries.BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=pretokens.PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def classes():
    return pretokens.character_classes()


@settings(max_examples=500)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=6))
def test_pretokenization_matches_regex(classes, texts):
    words, offsets = pretokens.split(pa.array(texts), classes)
    actual = [
        [word.decode() for word in words[start:end].to_pylist()]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(pretokens.PATTERN, text) for text in texts]


@settings(max_examples=500)
@given(word=st.text("aeinrstü한", min_size=1, max_size=40))
def test_encode_word_matches_tiktoken(ranks, library, word):
    assert bpe.encode_word(word.encode(), ranks) == library.encode_ordinary(word)


@pytest.mark.parametrize(
    "frequent_word_bytes",
    [0, 20_000, bpe.FREQUENT_WORD_BYTES],
    ids=["none", "small", "roomy"],
)
def test_token_ids_match_tiktoken_and_round_trip(
    spark, ranks, library, no_broadcasts, frequent_word_bytes
):
    many_words = (
        "".join(f" {number}" for number in range(20_000)) * bpe.MIN_FREQUENT_COUNT
    )
    records = make_records_with_duplicates(
        [
            *EDGE_CASE_TEXTS,
            "It's <|endoftext|> we'll  go\r\n\r\n",
            many_words,
            generate_text(1, 5000),
            generate_text(2, 50),
        ]
    )
    encoded = bpe.encode(table(spark, records), ranks, frequent_word_bytes)
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in records
    ]
    assert to_multiset(
        encoded.withColumn("bytes", bpe.decode_token_ids("ids", ranks))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "n_copies",
    [bpe.MIN_FREQUENT_COUNT - 1, bpe.MIN_FREQUENT_COUNT],
    ids=["rare", "frequent"],
)
def test_encodes_corpus_with_only_rare_or_only_frequent_words(
    spark, ranks, library, n_copies
):
    records = list(enumerate(["Each word comes once"] * n_copies))
    expected = [(doc_id, library.encode_ordinary(text)) for doc_id, text in records]
    assert to_multiset(bpe.encode(table(spark, records), ranks)) == to_multiset(
        expected
    )


def test_report_digests_match_tiktoken(spark, data_dir, records_of, library):
    expected = []
    for doc_id, text in records_of("documents", "doc_id", "text"):
        ids = np.array(library.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert to_multiset(queries.bpe_round_trip(spark, data_dir)) == to_multiset(expected)


def test_round_trip_preserves_invalid_utf8(spark, ranks):
    # Synthetic corrupted text.
    invalid_utf8 = b"caf\xc3 \xa9\xff\xfe ok \xe2\x82"
    docs = create_small_dataframe(
        spark, [(1, invalid_utf8)], "doc_id long, text binary"
    ).selectExpr("doc_id", "string(text) AS text")
    assert (
        bpe.encode(docs, ranks).select(bpe.decode_token_ids("ids", ranks)).first()[0]
        == invalid_utf8
    )


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark, ranks):
    def decode(ids):
        return (
            create_small_dataframe(spark, [(ids,)], "ids array<int>")
            .select(bpe.decode_token_ids("ids", ranks))
            .first()[0]
        )

    assert decode(None) == b""
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode([len(ranks) + 5])


def test_empty_input_returns_no_rows(spark, ranks):
    assert bpe.encode(table(spark, []), ranks).collect() == []
