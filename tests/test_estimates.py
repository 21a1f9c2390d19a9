"""Tests that approximate aggregations stay within their documented error bounds."""

import math
import re
from collections import Counter, defaultdict

import pytest

from moodtide import emotions
from moodtide.functions.text import STOP_WORDS
from moodtide.plans import estimates, ingest_sql, ratios_sql
from tests import odd_data
from tests.support import assert_same_rows, index_by_key, rows, run_sql


@pytest.fixture(params=["odd_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_comments(data_dir):
    return rows(run_sql(data_dir, ingest_sql.COMMENTS_WITH_ARTICLES))


def test_approx_commented_articles_within_error_bounds(spark, folder):
    article_ids = defaultdict(list)
    for comment in load_comments(folder):
        for month in (comment["comment_month"], "all"):
            article_ids[comment["section_code"], month].append(comment["article_id"])
    estimated = index_by_key(
        estimates.approx_commented_articles(spark, folder),
        "section_code",
        "comment_month",
    )
    assert estimated.keys() == article_ids.keys()
    for key, row in estimated.items():
        assert row["n_comments"] == len(article_ids[key])
        assert row["approx_articles"] == pytest.approx(
            len(set(article_ids[key])), rel=0.04
        )


def test_approx_length_quantiles_within_error_bounds(spark, folder):
    lengths = defaultdict(list)
    for comment in load_comments(folder):
        lengths["news", comment["section_code"]].append(len(comment["content"]))
    for example in rows(run_sql(folder, "FROM labelled_texts")):
        lengths["labelled", example["split"]].append(len(example["text"] or ""))
    estimated = index_by_key(
        estimates.approx_length_quantiles(spark, folder),
        "source",
        "group_name",
        "percentile_no",
    )
    assert estimated.keys() == {
        (*group, percentile)
        for group in lengths
        for percentile in estimates.PERCENTILES
    }
    for (*group, percentile), row in estimated.items():
        sorted_lengths = sorted(lengths[tuple(group)])
        n = len(sorted_lengths)
        acceptable_lengths = {
            length
            for rank, length in enumerate(sorted_lengths, start=1)
            if abs(rank - n * percentile / 100) <= 0.001 * n + 1
        }
        assert row["n_texts"] == n and row["approx_length"] in acceptable_lengths


def assert_frequent_words(spark, data_dir, share):
    counts = defaultdict(Counter)
    for comment in load_comments(data_dir):
        words = re.findall("[가-힣]{2,}", comment["content"])
        counts[comment["section_code"]].update(
            word for word in words if word not in STOP_WORDS
        )
    totals = {section: word_counts.total() for section, word_counts in counts.items()}
    estimated = index_by_key(
        estimates.approx_frequent_words(spark, data_dir, share), "section_code", "word"
    )
    assert estimated.keys() >= {
        (s, word)
        for s in counts
        for word, n in counts[s].items()
        if n >= share * totals[s]
    }
    for (section, word), row in estimated.items():
        assert (
            row["total_words"] == totals[section]
            and counts[section][word] >= 0.8 * share * totals[section]
        )
        assert row["approx_count"] == pytest.approx(
            counts[section][word], abs=0.1 * share * totals[section]
        )


def test_approx_frequent_words_within_error_bounds(spark, folder):
    assert_frequent_words(spark, folder, estimates.FREQUENT_WORD_MIN_SHARE)


def test_approx_frequent_words_when_cardinality_exceeds_sketch_capacity(
    spark, make_inputs
):
    def make_word(index):
        return chr(0xAC00 + index // 500) + chr(0xAC00 + index % 500)

    texts = (
        " ".join(
            [
                make_word(math.isqrt(n) // 3) * 2,
                *map(make_word, range(9 * n, 9 * n + 9)),
            ]
        )
        for n in range(3000)
    )
    comments = [
        (n, odd_data.VIRAL_ARTICLE, text, odd_data.VALID_TIMESTAMP, "0", "0", "100")
        for n, text in enumerate(texts)
    ]
    assert_frequent_words(spark, make_inputs(news_comments=comments), share=0.008)


def test_sampled_ratios_are_deterministic_and_within_error_bounds(
    spark, folder, configure
):
    weeks = index_by_key(estimates.sampled_weekly_ratios(spark, folder), "week_start")
    weekly_counts = Counter(
        comment["comment_week"]
        for comment in load_comments(folder)
        if comment["section_code"] == "100"
    )
    assert {key: week["n_comments"] for key, week in weeks.items()} == weekly_counts
    assert all(
        abs(weeks[key]["n_sampled"] - n / 10) <= 1.5 * math.sqrt(n) + 3
        for key, n in weekly_counts.items()
    )
    assert all(
        (week["joy"] is None) == (week["n_with_emotion"] == 0)
        for week in weeks.values()
    )
    for key, exact in index_by_key(
        run_sql(folder, ratios_sql.WEEKLY_EMOTION_RATIOS), "week_start"
    ).items():
        tolerance = 250 / math.sqrt(weeks[key]["n_with_emotion"])
        assert all(
            weeks[key][name] == pytest.approx(exact[name], abs=tolerance)
            for name in emotions.COLUMNS
        )

    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert (
        index_by_key(estimates.sampled_weekly_ratios(spark, folder), "week_start")
        == weeks
    )


def test_full_sample_matches_exact_ratios(spark, odd_dir):
    weekly_df = estimates.sampled_weekly_ratios(spark, odd_dir, fraction=1).filter(
        "n_with_emotion >= 50"
    )
    actual_df = weekly_df.selectExpr(
        "week_start", "n_with_emotion AS total_comments", *emotions.COLUMNS
    )
    assert_same_rows(actual_df, run_sql(odd_dir, ratios_sql.WEEKLY_EMOTION_RATIOS))
