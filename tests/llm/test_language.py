"""Test language identification on synthetic texts: held-out accuracy and weighting of text, URL and markup signals."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from moodtide.llm import queries
from moodtide.llm.language import (
    declared_language,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from moodtide.session import create_small_dataframe
from tests.llm.corpus import to_multiset, generate_text, table
from tests.support import index_by_key, evaluate, rows

SYLLABLES = {"de": ("sch", "ung", "ei", "ö"), "fr": ("eau", "oi", "qu", "é")}
AMBIGUOUS_WORD = "taxi"
SCHEMA = "doc_id long, text string, source string, declared string"


def generate_text_in_language(language, seed=0, n_words=30):
    return generate_text(seed, n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (lang, f"{generate_text_in_language(lang, seed)} {AMBIGUOUS_WORD}")
        for lang in SYLLABLES
        for seed in range(100, 140)
    ]
    return train_language_model(
        create_small_dataframe(
            spark, [*examples, (None, "x"), ("de", None)], "lang string, text string"
        )
    )


def test_accuracy_on_held_out_documents(spark, large_dir):
    documents = queries.read_corpus_table(spark, large_dir, "documents")
    is_held_out = pmod(xxhash64("text"), lit(2)) == 0
    trained_model = train_language_model(
        documents.filter(~is_held_out), examples_per_language=300
    )
    predictions = rows(
        identify_languages(
            documents.filter(is_held_out), trained_model, ["lang"], "source"
        )
    )
    assert (
        np.mean(
            [row["accepted"] and row["language"] == row["lang"] for row in predictions]
        )
        > 0.99
    )


def test_markup_and_url_decide_language_only_for_ambiguous_texts(
    spark, model, no_broadcasts
):
    known_host_records = [
        (
            0,
            generate_text_in_language(lang, n),
            f"https://www.{lang}-news.com/{n}",
            lang,
        )
        for lang in SYLLABLES
        for n in range(40)
    ]
    cases = {
        (AMBIGUOUS_WORD, "http://user@WWW.DE-NEWS.com:8080/x", None): "de",
        (AMBIGUOUS_WORD, "https://www.fr-news.com/", None): "fr",
        (AMBIGUOUS_WORD, "https://new-host.fr-news.com/", None): "fr",
        (AMBIGUOUS_WORD, "https://unseen.at/", None): "de",
        (AMBIGUOUS_WORD, "https://unseen.fr/", None): "fr",
        (AMBIGUOUS_WORD, None, "DE-ch"): "de",
        (AMBIGUOUS_WORD, None, "fr"): "fr",
        (generate_text_in_language("fr"), "https://www.de-news.com/", "de"): "fr",
    }
    records = [
        *known_host_records,
        *((n, *case) for n, case in enumerate(cases, start=1)),
        (99, AMBIGUOUS_WORD, None, None),
    ]
    predictions = identify_languages(
        table(spark, records, SCHEMA), model, address="source", declared="declared"
    )
    rows_by_id = index_by_key(predictions.filter("doc_id > 0"), "doc_id")
    assert not rows_by_id.pop(99)["accepted"]
    assert [
        (row["language"], row["accepted"]) for _, row in sorted(rows_by_id.items())
    ] == [(lang, True) for lang in cases.values()]


def test_rejects_edge_case_texts_and_unknown_languages(spark, model):
    unknown_texts = [None, "", " 12 !? ", "한국어로 쓴 글입니다", generate_text(1, 50)]
    records = [(1, text, None, None) for text in unknown_texts] + [
        (None, generate_text_in_language("de", n_words=50_000), "a", "")
    ] * 2
    predictions = identify_languages(
        table(spark, records, SCHEMA), model, address="source", declared="declared"
    )
    assert to_multiset(predictions.drop("confidence")) == to_multiset(
        [(1, "und", False)] * 5 + [(None, "de", True)] * 2
    )


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    records = [(1, generate_text_in_language("de"), "a", None)] * 2 + [
        (1, generate_text_in_language("fr"), None, None),
        (None, None, "a", None),
    ]
    docs = table(spark, records, SCHEMA)
    assert to_multiset(filter_by_language(docs, model)) == to_multiset(
        table(spark, records[:3], SCHEMA)
    )
    assert to_multiset(filter_by_language(docs, model, wanted=["de"])) == to_multiset(
        table(spark, records[:2], SCHEMA)
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(table(spark, []), model).collect() == []
    untrained_model = train_language_model(
        create_small_dataframe(spark, [], "lang string, text string")
    )
    assert to_multiset(
        identify_languages(table(spark, [(1, "words")]), untrained_model)
    ) == to_multiset([(1, "und", 1.0, False)])


def test_extracts_declared_language_from_markup(spark):
    pages = [
        "<HTML class=a LANG='de-AT'>",
        '<html><meta http-equiv="Content-Language" content="fr">',
        "<p lang=es>",
        None,
    ]
    assert evaluate(spark, declared_language("value"), pages) == [
        "de-AT",
        "fr",
        "",
        None,
    ]


def test_report_covers_documents_and_pages(spark, data_dir, records_of):
    report = index_by_key(queries.text_languages(spark, data_dir), "doc_id", "page_id")
    labels = {
        (doc_id, None): lang
        for doc_id, lang in records_of("documents", "doc_id", "lang")
    }
    labels |= {
        (None, page_id): url.split("/")[3]
        for page_id, url in records_of("pages", "page_id", "url")
    }
    assert report.keys() == labels.keys()
    assert (
        np.mean([report[key]["language"] == label for key, label in labels.items()])
        > 0.99
    )
