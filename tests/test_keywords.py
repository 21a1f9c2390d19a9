"""Tests for keyword and stem counts, using hand-computed examples."""

from moodtide.functions.text import STOP_WORDS
from moodtide.plans import keywords, vocabulary
from tests.odd_data import VALID_TIMESTAMP, url
from tests.support import index_by_key, rows, stored


def make_crawl_tables(titles, comments):
    """Build input tables from titles keyed by article ID and (article_id, text, day) comment tuples."""
    return {
        "news_articles": [
            (n, url(article_id), title, VALID_TIMESTAMP, article_id)
            for n, (article_id, title) in enumerate(titles.items())
        ],
        "news_comments": [
            (n, article_id, text, f"{day} 12:00:00", "0", "0", "100")
            for n, (article_id, text, day) in enumerate(comments)
        ],
    }


def counts(words_df):
    return {row["word"]: row["word_count"] for row in rows(words_df)}


def test_title_is_counted_once_per_comment(spark, make_inputs):
    titles = {"a": "정치 뉴스 정치", "b": "경제 정치 오늘"}
    folder = make_inputs(
        **make_crawl_tables(
            titles, [(article_id, "댓글", "2024-01-02") for article_id in "aab"]
        )
    )
    assert counts(keywords.daily_keywords(spark, folder)) == {"정치": 5, "경제": 1}
    assert counts(keywords.daily_keywords(spark, folder, section="b", k=1)) == {
        "경제": 1
    }


def test_weekly_keywords_aggregate_only_daily_top_k_unless_exact(spark, make_inputs):
    titles = {"a": "정치 정치 정치 날씨 날씨", "b": "경제 경제 경제 날씨 날씨"}
    folder = make_inputs(
        **make_crawl_tables(
            titles, [("a", "댓글", "2024-01-01"), ("b", "댓글", "2024-01-07")]
        )
    )
    assert counts(keywords.weekly_keywords(spark, folder, daily_k=1)) == {
        "정치": 3,
        "경제": 3,
    }
    assert counts(
        keywords.weekly_keywords(spark, folder, k=1, daily_k=1, exact=True)
    ) == {"날씨": 4}


def test_custom_stop_words_replace_defaults(spark, make_inputs, output):
    folder = make_inputs(
        **make_crawl_tables(
            {"a": "[속보] 정치 정치 정치 날씨 날씨 비"},
            [("a", "오늘 날씨 !", "2024-01-01")],
        )
    )
    assert counts(keywords.weekly_keywords(spark, folder, stop_words=[])) == {
        "정치": 3,
        "날씨": 2,
        "속보": 1,
    }
    assert counts(vocabulary.word_frequency(spark, folder, stop_words=["날씨"])) == {
        "오늘": 1
    }

    comparison_rows = rows(
        keywords.own_stop_word_keywords(spark, folder, output, ["정치", "정치"]).drop(
            "week_start"
        )
    )
    assert {tuple(row.values()) for row in comparison_rows} == {
        ("정치", None, None, 3, 1),
        ("날씨", 2, 1, 2, 2),
        ("속보", 1, 2, None, None),
    }
    assert counts(stored(spark, output, "own_daily_keywords")) == {"날씨": 2, "속보": 1}
    for row in rows(
        keywords.own_stop_word_keywords(spark, folder, stop_words=STOP_WORDS)
    ):
        assert (row["word_count"], row["word_rank"]) == (
            row["default_count"],
            row["default_rank"],
        )


def test_word_stems_lists_surface_forms_and_excludes_stop_words(spark, make_inputs):
    comments = [
        (
            "a",
            "돈을 돈을 돈이 돈 것은 말을 더 먹었다 먹고 먹는다 있고 있는 있다",
            "2024-01-31",
        )
    ]
    stems_df = vocabulary.word_stems(
        spark, make_inputs(**make_crawl_tables({"a": "돈은"}, comments))
    )
    assert sorted(tuple(row.values()) for row in rows(stems_df)) == [
        ("돈", 5, 4, ["돈을", "돈", "돈은", "돈이"]),
        ("먹다", 3, 3, ["먹고", "먹는다", "먹었다"]),
    ]


def test_monthly_trends_aggregate_inflected_forms_and_exclude_stop_words(
    spark, make_inputs, output
):
    comments = [
        ("a", "정부가 정부는 기자가 고양이", "2024-01-31"),
        ("a", "정부 기자는 ㅋㅋ", "2024-02-01"),
    ]
    trends_df = vocabulary.morpheme_monthly_trends(
        spark,
        make_inputs(**make_crawl_tables({"a": "[속보] 정부의"}, comments)),
        output,
    )
    assert {tuple(row.values()) for row in rows(trends_df)} == {
        ("comment", "정부", "2024-01", 2, 2, 200 / 3, 3),
        ("comment", "고양이", "2024-01", 1, 1, 100 / 3, 1),
        ("comment", "정부", "2024-02", 1, 1, 100, 3),
        ("title", "정부", "2024-01", 1, 1, 100, 2),
        ("title", "정부", "2024-02", 1, 1, 100, 2),
    }
    assert index_by_key(
        stored(spark, output, "morpheme_frequencies"), "source", "morpheme"
    ).keys() == {
        ("comment", "정부"),
        ("comment", "고양이"),
        ("title", "정부"),
    }
