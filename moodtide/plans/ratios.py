"""Emotion counts and weighted ratios by week, article and headline word."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, count, explode

from moodtide import emotions
from moodtide.emotions import COMMENT_THRESHOLD
from moodtide.functions import text
from moodtide.models.saved import SavedClassifier
from moodtide.models.scoring import score_crawl
from moodtide.operators import ratios
from moodtide.operators.anomalies import Analysis
from moodtide.operators.crawl import Crawl
from moodtide.sources.inputs import Inputs


def load_scored_crawl(
    spark: SparkSession,
    data_dir: str,
    classifier: SavedClassifier,
    section: str | None = None,
) -> Crawl:
    """Load the crawl, optionally filtered to one section, and add each comment's emotion probabilities."""
    inputs = Inputs(spark, data_dir)
    return score_crawl(Crawl.read(inputs), classifier.load(inputs), section)


def compute_section_weekly_totals(
    spark: SparkSession, data_dir: str, analysis: Analysis, classifier: SavedClassifier
) -> DataFrame:
    """Aggregate the analysed section by week, dropping weeks below the minimum comment count."""
    weekly_totals = ratios.aggregate_crawl_by_week(
        load_scored_crawl(spark, data_dir, classifier, analysis.section),
        analysis.threshold,
    )
    return ratios.filter_by_min_comments(weekly_totals, analysis.min_comments)


def weekly_emotion_counts(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = Analysis(),
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Count the section's comments by week and emotion, excluding those with no predicted emotion."""
    count_columns = (
        col(column).alias(name)
        for column, name in zip(ratios.COMMENT_COUNT_COLUMNS, emotions.COLUMNS)
    )
    weekly_totals = compute_section_weekly_totals(spark, data_dir, analysis, classifier)
    return weekly_totals.select("week_start", "total_comments", *count_columns)


def weekly_emotion_ratios(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = Analysis(),
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Compute the section's weekly weighted emotion percentages over comments with at least one emotion."""
    weekly_totals = compute_section_weekly_totals(spark, data_dir, analysis, classifier)
    return weekly_totals.select("week_start", "total_comments", *ratios.ratio_columns())


def article_emotion_ratios(
    spark: SparkSession,
    data_dir: str,
    threshold: float = COMMENT_THRESHOLD,
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Compute emotion ratios per article. The ratios are null if no comment has a predicted emotion."""
    article_totals = ratios.aggregate_by_article(
        load_scored_crawl(spark, data_dir, classifier), threshold
    )
    return article_totals.select(
        "article_id",
        "section_code",
        "n_comments",
        "total_comments",
        *ratios.ratio_columns()
    )


def keyword_emotion_ratios(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = Analysis(),
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Compute emotion ratios per headline word for the analysed section."""
    article_totals = ratios.aggregate_by_article(
        load_scored_crawl(spark, data_dir, classifier, analysis.section),
        analysis.threshold,
    )
    word_totals = (
        article_totals.filter("total_comments > 0")
        .withColumn("word", explode(array_distinct(text.words("title"))))
        .groupBy("word")
        .agg(count("*").alias("n_articles"), *ratios.sum_totals())
    )
    return ratios.filter_by_min_comments(word_totals, analysis.min_comments).select(
        "word", "n_articles", "total_comments", *ratios.ratio_columns()
    )
