"""Tests for anomaly explanation and classifier monitoring jobs, using synthetic crawls and hand-computed results."""

import datetime

import pytest

from moodtide import emotions
from moodtide.operators.anomalies import Analysis
from moodtide.plans import anomalies, evaluation, scoring
from tests.odd_data import VALID_TIMESTAMP, url
from tests.support import index_by_key, rows

# Single-token probabilities: 역겹다 gives Disgust 0.95, 기쁘다 gives Joy 0.95 and 글쎄 gives Disgust 0.62.
MODEL = [
    ("<bias>", *[-2.0] * 8),
    ("역겹다", *[0.0] * 7, 5.0),
    ("기쁘다", 0.0, 0.0, 5.0, *[0.0] * 5),
    ("글쎄", *[0.0] * 7, 2.5),
]
SINGLE_COMMENT_MINIMUM_ANALYSIS = Analysis(min_comments=1)
MONDAYS = [datetime.date(2024, 1, 1) + datetime.timedelta(weeks=n) for n in range(6)]


@pytest.fixture
def crawl(make_inputs):
    """Return a factory that builds an input directory from (title, text, week) comment tuples.

    Each distinct title becomes an article in section 100.
    """

    def write_crawl(*comments):
        titles = sorted({title for title, _, _ in comments})
        return make_inputs(
            news_articles=[
                (n, url(title), title, VALID_TIMESTAMP, "100")
                for n, title in enumerate(titles)
            ],
            news_comments=[
                (n, title, text, f"{MONDAYS[week]} 12:00:00", "0", "0", "100")
                for n, (title, text, week) in enumerate(comments)
            ],
            emotion_model=MODEL,
        )

    return write_crawl


def test_sensitivity_excludes_top_article_by_comment_count_not_emotion(spark, crawl):
    input_dir = crawl(
        *[("날씨", "그렇군", 0)] * 4,
        ("날씨", "기쁘다", 0),
        *[("비리", "역겹다", 0)] * 3,
    )
    (row,) = rows(
        anomalies.viral_article_sensitivity(
            spark, input_dir, SINGLE_COMMENT_MINIMUM_ANALYSIS
        )
    )
    assert (
        row["title"],
        row["article_share_pct"],
        row["ratio"],
        row["rest_ratio"],
    ) == ("날씨", 62.5, 75, 100)


def test_surging_words_exceed_expected_frequency_in_anomalous_week(spark, crawl):
    baseline_comments = [("국회 예산", "기쁘다", week) for week in range(5)]
    (row,) = rows(
        anomalies.anomaly_week_surging_words(
            spark,
            crawl(*baseline_comments, *[("국회 비리", "역겹다", 5)] * 3),
            SINGLE_COMMENT_MINIMUM_ANALYSIS,
        )
    )
    # 비리 accounts for 3 of the 16 words overall, and the anomalous week has 6 words.
    assert tuple(row.values()) == (MONDAYS[5], "비리", 3, 6 * 3 / 16, 1)


def test_truncated_tokens_count_as_in_vocabulary_but_are_not_scored(spark, crawl):
    input_dir = crawl(
        ("제목", "음 " * 64 + "역겹다", 0),
        ("제목", "기쁘다 음", 0),
        ("제목", "음 음 음", 0),
    )
    (coverage,) = rows(scoring.monthly_token_coverage(spark, input_dir))
    assert tuple(coverage.values()) == (
        "100",
        "2024-01",
        3,
        70,
        2,
        2,
        pytest.approx(100 * 2 / 70),
    )

    shift_by_emotion = index_by_key(
        scoring.whole_text_rescoring_shift(spark, input_dir).drop("section_code"),
        "emotion_id",
    )
    assert [tuple(shift_by_emotion[i].values()) for i in (0, 2, 7)] == [
        (0, 0, 0, 0, 3),
        (2, 1, 0, 0, 2),
        (7, 0, 0, 1, 2),
    ]


def test_selects_highest_threshold_with_best_f1(spark, make_inputs):
    disgust, joy = (emotions.FINE_LABELS[name][:1] for name in ("Disgust", "Joy"))
    texts = [
        ("a", "validation", "역겹다", disgust),
        ("b", "validation", "글쎄", disgust),
        ("c", "validation", "기쁘다", joy),
    ]
    best_thresholds = index_by_key(
        evaluation.best_emotion_thresholds(
            spark, make_inputs(labelled_texts=texts, emotion_model=MODEL)
        ),
        "emotion_id",
    )
    assert [
        (best_thresholds[i]["threshold_pct"], best_thresholds[i]["f1_score"])
        for i in (2, 7)
    ] == [(95, 1), (62, 1)]
