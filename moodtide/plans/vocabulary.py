"""Exploratory analysis of the crawl: word frequencies and monthly trends in comment volume and vocabulary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    size,
    sort_array,
    struct,
)

from moodtide.functions import text
from moodtide.functions.numbers import percent
from moodtide.functions.text import SHORT_STOP_WORDS, STOP_WORDS
from moodtide.operators import keywords, morphemes, trends
from moodtide.operators.crawl import Crawl
from moodtide.operators.trends import TREND_TOP_K
from moodtide.session import materialize, resolve_output_dir
from moodtide.sources.inputs import Inputs
from moodtide.sources.tables import publish

STOP_STEMS = STOP_WORDS + SHORT_STOP_WORDS


def word_frequency(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return the occurrence count, comment count and percentage share of each word in the comments."""
    comments = Crawl.read(Inputs(spark, data_dir)).joined()
    counts = materialize(
        keywords.explode_words_with_first_flag(
            comments, "content", stop_words=stop_words
        )
        .groupBy("word")
        .agg(count("*").alias("word_count"), count_if("is_first").alias("n_comments"))
    )
    total_words = counts.agg(F.sum("word_count")).scalar()
    return counts.withColumn("share_pct", percent("word_count", total_words))


def monthly_comment_trend(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Count comments, articles with comments, words and votes per section and month."""
    totals = [
        F.sum(size(text.words("content", stop_words))).alias("n_words"),
        F.sum("recommend_count").alias("recommends"),
        F.sum("unrecommend_count").alias("unrecommends"),
    ]
    article_months = Crawl.read(Inputs(spark, data_dir)).per_article(
        "comment_month", totals=totals
    )
    return article_months.groupBy("section_code", "comment_month").agg(
        F.sum("n_comments").alias("n_comments"),
        count("*").alias("n_articles"),
        *(
            F.sum(name).alias(name)
            for name in ("n_words", "recommends", "unrecommends")
        ),
    )


def monthly_word_trends(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = TREND_TOP_K,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Compute monthly trends for the top ``k`` words in titles and in comments.

    Writes ``word_frequencies`` (the full vocabulary) and ``word_trends``, and returns the latter.
    """
    output = resolve_output_dir(spark, output)
    monthly_counts = materialize(
        trends.count_words_by_month(Crawl.read(Inputs(spark, data_dir)), stop_words)
    )
    overall_counts = publish(
        trends.sum_monthly_counts(monthly_counts), f"{output}/word_frequencies"
    )
    return publish(
        trends.build_trend_table(monthly_counts, overall_counts, k),
        f"{output}/word_trends",
    )


def morpheme_monthly_trends(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_words: Sequence[str] = STOP_STEMS,
) -> DataFrame:
    """Count stems in titles and comments, overall and by month, aggregating across inflected forms.

    Excludes suffixes, stop words and stems that are stop words. Segmentation runs once per distinct
    word rather than per occurrence. Writes ``morpheme_dictionary``, ``morpheme_frequencies`` and
    ``morpheme_trends``, which has one row per source, stem and month in which the stem occurs.
    """
    output = resolve_output_dir(spark, output)
    word_counts = _count_monthly_word_forms(spark, data_dir)
    dictionary = publish(
        _extract_stems(word_counts, stop_words), f"{output}/morpheme_dictionary"
    )
    monthly_counts = materialize(
        word_counts.join(dictionary.select("word", "stem"), "word")
        .groupBy("source", col("stem").alias("morpheme"), "comment_month")
        .agg(F.sum("word_count").alias("morpheme_count"), count("*").alias("n_forms"))
    )
    overall_counts = publish(
        monthly_counts.groupBy("source", "morpheme").agg(
            F.sum("morpheme_count").alias("total_count")
        ),
        f"{output}/morpheme_frequencies",
    )
    month_totals = monthly_counts.groupBy("source", "comment_month").agg(
        F.sum("morpheme_count").alias("month_count")
    )
    # Safe to broadcast: at most two rows per month, regardless of crawl size.
    joined = monthly_counts.join(
        broadcast(month_totals), ["source", "comment_month"]
    ).join(overall_counts, ["source", "morpheme"])
    morpheme_trends = joined.select(
        "source",
        "morpheme",
        "comment_month",
        "morpheme_count",
        "n_forms",
        percent("morpheme_count", "month_count").alias("share_pct"),
        "total_count",
    )
    return publish(morpheme_trends, f"{output}/morpheme_trends")


def word_stems(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_STEMS
) -> DataFrame:
    """Return each non-stop-word stem in titles and comments with its count and its forms by descending frequency."""
    forms = sort_array(collect_list(struct(-col("word_count"), "word")))["word"]
    by_stem = _extract_stems(
        _count_monthly_word_forms(spark, data_dir), stop_words
    ).groupBy("stem")
    return by_stem.agg(
        F.sum("word_count").alias("stem_count"),
        count("*").alias("n_forms"),
        forms.alias("forms"),
    )


def _count_monthly_word_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Hangul tokens by month. Stop words are retained because they help segment their inflected forms."""
    counts = trends.count_words_by_month(
        Crawl.read(Inputs(spark, data_dir)), (), text.hangul_runs
    )
    return materialize(counts.filter("word IS NOT NULL"))


def _extract_stems(word_counts: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    segmented = morphemes.segment_words(
        word_counts.groupBy("word").agg(F.sum("word_count").alias("word_count"))
    )
    return segmented.filter(
        ~col("word").isin(list(stop_words)) & ~col("stem").isin(list(stop_words))
    )
