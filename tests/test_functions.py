"""Tests for column expressions, using hand-computed examples and Python reference implementations."""

import datetime
import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from moodtide import emotions
from moodtide.functions import cleaning, labels, numbers, periods, scores, text
from moodtide.functions.times import utc_time
from tests import brute_force, odd_data
from tests.support import evaluate


def assert_expression_results(spark, expression, examples, data_type="string"):
    assert evaluate(spark, expression, [value for value, _ in examples], data_type) == [
        expected for _, expected in examples
    ]


def test_article_id_ends_at_query_string_or_next_article_segment(spark):
    examples = [
        ("https://news.example/article/001/0123?sid=100", "001/0123"),
        ("https://news.example/article/001/0123", "001/0123"),
        ("https://news.example/a/article/7/article/8", "7"),
        ("https://news.example/article/7?next=/article/8", "7"),
        ("https://news.example/article/?sid=100", ""),
        ("https://news.example/Article/5", None),
    ]
    assert_expression_results(
        spark, cleaning.extract_article_id(col("value")), examples
    )


def test_missing_value_markers_require_exact_match(spark):
    missing = [None, "", *cleaning.MISSING_MARKERS]
    present = [" ", " NA", "none", "Null", "0"]
    assert all(evaluate(spark, cleaning.is_missing("value"), missing))
    assert not any(evaluate(spark, cleaning.is_missing("value"), present))


def test_is_integer_does_not_coerce_values(spark):
    is_integer = cleaning.is_integer(col("value"))
    assert all(evaluate(spark, is_integer, ["0", "-5", " +007 ", "9" * 18]))
    assert not any(
        evaluate(
            spark,
            is_integer,
            ["1,204", "12.0", "1e3", "-", "１２", "1\n", "\t1", "9" * 19],
        )
    )


def test_timestamp_parsing_requires_valid_value_and_exact_format(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_timestamp = "2024-03-10 02:30:00"
    timestamps = [
        *odd_data.INVALID_TIMESTAMPS,
        dst_gap_timestamp,
        "2024-02-29 23:59:59",
        "9999-12-30 00:00:00",
    ]
    assert_expression_results(
        spark,
        utc_time(col("value")),
        [(value, brute_force.parse_time(value)) for value in timestamps],
    )


def test_weeks_start_on_monday_in_any_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Seoul"})
    day = periods.to_day(utc_time(col("value")))
    timestamps = ["2023-12-31 23:59:59", "2024-01-01 00:00:00"]
    assert evaluate(spark, periods.to_week_start(day), timestamps) == [
        datetime.date(2023, 12, 25),
        datetime.date(2024, 1, 1),
    ]
    assert evaluate(spark, periods.to_year_month(day), timestamps) == [
        "2023-12",
        "2024-01",
    ]


def test_extracts_whole_hangul_words_and_removes_stop_words(spark):
    title = "[속보] 정치, 뉴스! ABC 경제 3개 오늘은"
    assert_expression_results(
        spark,
        text.hangul_only("value"),
        [(title, "속보 정치 뉴스 경제 개 오늘은"), ("ABC 123", ""), (None, "")],
    )
    assert_expression_results(
        spark,
        text.words("value"),
        [(title, ["정치", "경제", "오늘은"]), ("정치ㅋ정치", ["정치"] * 2), (None, [])],
    )


@given(
    texts=st.lists(st.text("가힣aZ09 _\n.ㅋ😀漢\uabff\ud7a4", max_size=30), min_size=30)
)
def test_tokens_match_reference_regex(spark, texts):
    assert_expression_results(
        spark,
        text.tokens("value", max_tokens=3),
        [(value, brute_force.tokens(value, 3)) for value in texts],
    )


def test_strip_follows_the_unicode_white_space_property(spark):
    examples = [
        ("\u3000\t가 나\u00a0\n", "가 나"),
        ("\u0085 ", ""),
        ("\u200b가\x1f", "\u200b가\x1f"),
        ("0", "0"),
    ]
    assert_expression_results(spark, text.strip("value"), examples)


def test_fine_labels_map_to_sorted_distinct_emotion_ids(spark):
    examples = [
        ([0, 6, 8], [0, 1]),
        ([5, 42, 31], [2, 6]),
        ([24], []),
        ([31, 38, -1, 44, None], []),
        (None, []),
    ]
    assert_expression_results(
        spark, labels.labels_to_emotion_ids("value"), examples, "array<int>"
    )


def test_multi_hot(spark):
    assert_expression_results(
        spark,
        labels.multi_hot("value"),
        [([1, 5], [0, 1, 0, 0, 0, 1, 0, 0])],
        "array<int>",
    )


def test_prediction_threshold_is_inclusive(spark):
    examples = [
        ([0.9, 0.1, 0.8, 0.0, 0.0, 0.0, 0.0, 0.7999], ["분노", "기쁨"]),
        ([0.3] * 8, ["other"]),
    ]
    assert_expression_results(
        spark, scores.predicted_labels("value", 0.8), examples, "array<double>"
    )


def test_extreme_logits_give_finite_results(spark):
    logits = [[0.0] * 8, [-8000.0] * 8, [8000.0] * 8]
    assert evaluate(
        spark, scores.logits_to_probabilities("value"), logits, "array<double>"
    ) == [[0.5] * 8, [0] * 8, [1] * 8]
    losses = evaluate(
        spark, scores.cross_entropy("value", "array(0)"), logits, "array<double>"
    )
    assert losses == pytest.approx([math.log(2), 1000, 7000])


def test_uniform_draws_depend_only_on_key_and_seed(spark):
    keys = list(range(2000))
    draws = evaluate(spark, numbers.uniform("value", seed=1), keys, "bigint")
    assert (
        draws
        == evaluate(spark, numbers.uniform("value", seed=1), keys[::-1], "bigint")[::-1]
    )
    assert draws != evaluate(spark, numbers.uniform("value", seed=2), keys, "bigint")
    assert sorted(draws) == pytest.approx([key / len(keys) for key in keys], abs=0.04)


def test_resolves_emotion_ids_from_english_or_korean_names():
    assert emotions.resolve_ids(["혐오", "anger", "Disgust"]) == (7, 0)
    for names in ([], ["Boredom"]):
        with pytest.raises(ValueError, match="choose one or more emotions"):
            emotions.resolve_ids(names)
