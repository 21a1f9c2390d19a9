"""Test the pipeline end to end, from documents to token IDs. The injected rows and their credential are synthetic."""

import pyarrow.parquet as pq
import pytest
import tiktoken

import corpus_pipeline
from moodtide.llm import bpe, pretokens, queries
from tests.llm.corpus import to_multiset, replace_random_words, table
from tests.support import to_arrow_table, rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def clean_texts(records_of):
    """Sample (text, lang) pairs from labelled documents, sorting their distinct words to avoid shared passages."""
    lang_by_text = {
        text: lang
        for text, lang in records_of("documents", "text", "lang")
        if 1000 < len(text) < 2000
    }
    lang_by_sorted_text = {
        " ".join(sorted(filter(str.isalpha, set(text.split())))): lang
        for text, lang in lang_by_text.items()
    }
    return list(lang_by_sorted_text.items())[::8]


def write_folder(folder, documents, benchmark_items):
    pq.write_table(documents.toArrow(), folder / "documents.parquet")
    pq.write_table(
        to_arrow_table(list(enumerate(benchmark_items)), "item_id long, text string"),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path, clean_texts):
    (
        (contaminated_text, contaminated_lang),
        (secret_doc_text, secret_doc_lang),
        *clean,
    ) = clean_texts
    benchmark_item = " ".join(contaminated_text.split()[20:50])
    texts_to_drop = [
        clean[0],
        (replace_random_words(clean[1][0], 1, 1), None),
        (contaminated_text, contaminated_lang),
        (None, "en"),
        ("", None),
        ("1 2 3", "en"),
    ]
    texts = [
        *clean,
        (f"{secret_doc_text} password=9f3b7c01d2e4a5f6", secret_doc_lang),
        *texts_to_drop,
        ("한국어로 쓴 글입니다", None),
    ]
    records = [
        (n, text, lang, None if n % 5 else "a", len(text or ""))
        for n, (text, lang) in enumerate(texts)
    ]
    folder = write_folder(
        tmp_path, table(spark, [*records, records[2]], SCHEMA), [benchmark_item]
    )

    ranks = bpe.read_ranks(queries.tokenizer_file(queries.BPE_RANKS_FILE))
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=pretokens.PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected_token_ids = [
        reference_tokenizer.encode_ordinary(text)
        for text in (*dict(clean), f"{secret_doc_text} password=<SECRET>")
    ]
    assert to_multiset(corpus_pipeline.run(spark, folder)) == to_multiset(
        [(n, ids, len(ids)) for n, ids in enumerate(expected_token_ids)]
    )


def test_redaction_preserves_columns_and_updates_n_chars(spark, data_dir):
    docs = table(
        spark,
        [(1, "é token=9f3b7c01d2e4a5f6", "en", "a", 24), (2, None, None, None, 5)],
        SCHEMA,
    )
    expected = table(
        spark,
        [(1, "é token=<SECRET>", "en", "a", 16), (2, None, None, None, 5)],
        SCHEMA,
    )
    result = corpus_pipeline.without_secrets(spark, docs, data_dir)
    assert result.columns == docs.columns and to_multiset(result) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        rows(
            corpus_pipeline.run(
                spark, write_folder(tmp_path, table(spark, [], SCHEMA), [])
            )
        )
        == []
    )
