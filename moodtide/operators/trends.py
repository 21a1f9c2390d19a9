"""Overall and monthly word frequencies for titles and comments."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode_outer,
    expr,
    inline,
    struct,
    when,
    zeroifnull,
)

from moodtide.functions import text
from moodtide.functions.numbers import percent
from moodtide.operators.crawl import Crawl
from moodtide.operators.ranking import top_k

TREND_TOP_K = 20


def count_words_by_month(
    crawl: Crawl,
    stop_words: Sequence[str] = text.STOP_WORDS,
    tokenize: Callable[[str], Column] = text.word_candidates,
) -> DataFrame:
    """Compute ``word_count`` per ``source``, ``comment_month`` and ``word``. A title counts once per comment.

    Stop words and texts without words map to a null word with a count of 0, so every
    month with a comment has a row in both sources.
    """
    comments = crawl.joined().selectExpr(
        "'comment' AS source", "comment_month", "content AS text", "1L AS copies"
    )
    titles = crawl.per_article("comment_month").selectExpr(
        "'title'", "comment_month", "title", "n_comments"
    )
    occurrences = comments.union(titles).withColumn(
        "word", explode_outer(tokenize("text"))
    )
    return (
        occurrences.withColumn(
            "word", when(text.is_keyword(col("word"), stop_words), col("word"))
        )
        .groupBy("source", "comment_month", "word")
        .agg(expr("sum(IF(word IS NULL, 0, copies)) AS word_count"))
    )


def sum_monthly_counts(monthly_counts: DataFrame) -> DataFrame:
    """Compute ``total_count`` per ``source`` and ``word`` across all months."""
    words = monthly_counts.filter("word IS NOT NULL")
    return words.groupBy("source", "word").agg(F.sum("word_count").alias("total_count"))


def build_trend_table(
    monthly_counts: DataFrame, overall_counts: DataFrame, k: int = TREND_TOP_K
) -> DataFrame:
    """Return the monthly count and share of that month's words for each source's overall top ``k`` words."""
    top_words = top_k(
        overall_counts, k, ["source"], [desc("total_count"), "word"], "word_rank"
    )
    top_word_lists = top_words.groupBy("source").agg(
        collect_list(struct("word", "total_count")).alias("leaders")
    )
    month_totals = monthly_counts.groupBy("source", "comment_month").agg(
        F.sum("word_count").alias("month_words")
    )
    month_word_grid = month_totals.join(top_word_lists, "source").select(
        "source", "comment_month", "month_words", inline("leaders")
    )
    top_word_counts = monthly_counts.join(
        broadcast(top_words.select("source", "word")), ["source", "word"], "left_semi"
    )
    return month_word_grid.join(
        top_word_counts, ["source", "word", "comment_month"], "left"
    ).select(
        "source",
        "word",
        "comment_month",
        zeroifnull("word_count").alias("word_count"),
        percent("word_count", "month_words").alias("share_pct"),
        "total_count",
    )
