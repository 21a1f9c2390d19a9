"""Keyword extraction from article titles, weighted by comment count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    posexplode_outer,
    sort_array,
)

from moodtide.functions import periods, text
from moodtide.functions.text import STOP_WORDS
from moodtide.operators.ranking import collect_in_rank_order, top_k

DAILY_TOP_K = 20
WEEKLY_TOP_K = 10


def explode_words(
    df: DataFrame,
    text_column: str,
    *keep_columns: str,
    stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Explode ``text_column`` into one row per keyword occurrence, retaining ``keep_columns``."""
    exploded = df.select(
        *keep_columns, explode(text.word_candidates(text_column)).alias("word")
    )
    return exploded.filter(text.is_keyword(col("word"), stop_words))


def explode_words_with_first_flag(
    df: DataFrame,
    text_column: str,
    *keep_columns: str,
    stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Like :func:`explode_words`, but set ``is_first`` on one occurrence of each word in each text.

    Counting the flag gives a word's document frequency without shuffling (word, text) pairs.
    """
    sorted_words = df.select(
        *keep_columns, sort_array(text.word_candidates(text_column)).alias("words")
    )
    exploded = sorted_words.select("*", posexplode_outer("words").alias("at", "word"))
    flagged = exploded.select(
        *keep_columns, "word", expr("NOT word <=> get(words, at - 1) AS is_first")
    )
    return flagged.filter(text.is_keyword(col("word"), stop_words))


def count_title_words(
    article_counts: DataFrame, *by: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Count the words in ``title``, weighting each occurrence by ``n_comments``."""
    occurrences = explode_words(
        article_counts, "title", *by, "n_comments", stop_words=stop_words
    )
    return occurrences.groupBy(*by, "word").agg(F.sum("n_comments").alias("word_count"))


def get_top_words(counts: DataFrame, k: int, *by: str) -> DataFrame:
    """Return each group's ``k`` most frequent words with ``word_rank``, breaking ties by code point order."""
    return top_k(counts, k, by, [desc("word_count"), "word"], "word_rank")


def get_daily_top_words(
    article_counts: DataFrame,
    k: int = DAILY_TOP_K,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each day's top title words, given comment counts per article and ``comment_day``."""
    return get_top_words(
        count_title_words(article_counts, "comment_day", stop_words=stop_words),
        k,
        "comment_day",
    )


def get_weekly_top_words(daily_counts: DataFrame, k: int = WEEKLY_TOP_K) -> DataFrame:
    """Return each week's top words, summing only the days on which a word appears in ``daily_counts``."""
    weekly_counts = daily_counts.groupBy(
        periods.to_week_start("comment_day").alias("week_start"), "word"
    ).agg(
        F.sum("word_count").alias("word_count"), count("*").cast("int").alias("n_days")
    )
    return get_top_words(weekly_counts, k, "week_start")


def with_top_keywords(weeks: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Add ``top_keywords``: each week's top words as a comma-separated string, empty if there are none."""
    weekly_keywords = (
        get_weekly_top_words(daily_counts)
        .groupBy("week_start")
        .agg(
            array_join(collect_in_rank_order("word", "word_rank"), ", ").alias(
                "top_keywords"
            )
        )
    )
    return weeks.join(weekly_keywords, "week_start", "left").fillna(
        {"top_keywords": ""}
    )


def find_surging_words(
    weekly_counts: DataFrame, weeks: DataFrame, k: int = WEEKLY_TOP_K
) -> DataFrame:
    """For each of ``weeks``, return the words that most exceed the ``expected_count`` based on their overall share."""
    word_totals = weekly_counts.groupBy("word").agg(
        F.sum("word_count").alias("total_count")
    )
    week_totals = (
        weekly_counts.groupBy("week_start")
        .agg(F.sum("word_count").alias("week_count"))
        .join(weeks, "week_start")
    )
    baseline_share = (
        col("total_count") / weekly_counts.agg(F.sum("word_count")).scalar()
    )
    with_expected = (
        weekly_counts.join(
            broadcast(week_totals), "week_start"
        )  # At most one row per calendar week.
        .join(word_totals, "word")
        .select(
            "week_start",
            "word",
            "word_count",
            (col("week_count") * baseline_share).alias("expected_count"),
        )
    )
    excess = col("word_count") - col("expected_count")
    return top_k(
        with_expected.filter(excess >= 1),
        k,
        ["week_start"],
        [excess.desc(), "word"],
        "word_rank",
    )
