"""Streaming jobs that read raw records as Parquet files from landing directories.

Each job processes the files that arrived since its last run and returns a snapshot of its output table.
Use :class:`TriggerSettings` to keep it running instead. ``data_dir`` holds the static articles and the model.
Comments may arrive in any order, but articles must arrive in crawl order.
When a site changes its timestamp format, extend ``time_formats``; already ingested records are not reprocessed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from moodtide import emotions
from moodtide.emotions import COMMENT_THRESHOLD
from moodtide.functions.text import STOP_WORDS
from moodtide.functions.times import STANDARD_FORMATS
from moodtide.models.saved import SavedClassifier
from moodtide.operators.anomalies import POLITICS_SECTION
from moodtide.operators.ratios import MIN_COMMENTS
from moodtide.operators.zscore import ALPHA
from moodtide.plans.incremental import (
    DailyKeywordStore,
    WeeklyRatioStore,
    stage_articles,
)
from moodtide.sources.comment_files import read_comment_folder
from moodtide.sources.inputs import Inputs
from moodtide.sources.schemas import COMMENT_FILES, NEWS_ARTICLES, NEWS_COMMENTS
from moodtide.sources.tables import Table
from moodtide.streaming import articles, files, trends
from moodtide.streaming.connect import TriggerSettings


def stream_new_articles(
    spark: SparkSession,
    landing: str,
    output: str,
    pace: TriggerSettings = TriggerSettings(),
    time_formats: Sequence[str] = STANDARD_FORMATS,
) -> DataFrame:
    """Ingest articles incrementally, deduplicating repeated crawls."""
    pace.run(
        spark,
        articles.new_articles(
            pace.read(spark, landing, NEWS_ARTICLES), output, time_formats
        ),
    )
    return Table(spark, f"{output}/new_articles").read()


def stream_comments_with_articles(
    spark: SparkSession,
    article_landing: str,
    comment_landing: str,
    output: str,
    pace: TriggerSettings = TriggerSettings(),
    n_buckets: int = articles.N_ARTICLE_BUCKETS,
    time_formats: Sequence[str] = STANDARD_FORMATS,
) -> DataFrame:
    """Join the comment stream to the article stream, regardless of which side arrives first.

    Known articles and unmatched comments are partitioned into ``n_buckets``; a batch reads only the affected ones.
    """
    raw_articles = pace.read(spark, article_landing, NEWS_ARTICLES)
    raw_comments = pace.read(spark, comment_landing, NEWS_COMMENTS)
    pace.run(
        spark,
        articles.comments_with_articles(
            raw_articles, raw_comments, output, n_buckets, time_formats
        ),
    )
    columns = (
        "comment_row",
        "article_id",
        "comment_date",
        "pub_datetime",
        "title",
        "section_code",
        "comment_week",
    )
    return Table(spark, f"{output}/streamed_comments").read().select(*columns)


def stream_file_scoring(
    spark: SparkSession,
    data_dir: str,
    landing: str,
    output: str,
    threshold: float = COMMENT_THRESHOLD,
    plain_files: bool = False,
    pace: TriggerSettings = TriggerSettings(),
    classifier: SavedClassifier = SavedClassifier(),
    time_formats: Sequence[str] = STANDARD_FORMATS,
) -> DataFrame:
    """Score the comments in each incoming CSV file, quarantining invalid files without failing the stream.

    Files arrive as rows with ``file_name`` and ``body`` or, with ``plain_files``, as raw CSV files.
    """
    if plain_files:
        file_stream = read_comment_folder(pace.reader(spark), landing)
    else:
        file_stream = pace.read(spark, landing, COMMENT_FILES)
    inputs = Inputs(spark, data_dir)
    articles_df = stage_articles(inputs, output, time_formats)
    model = classifier.load(inputs)
    pace.run(
        spark,
        files.build_file_scoring_writer(
            file_stream, articles_df, model, output, threshold, time_formats
        ),
    )
    return Table(spark, f"{output}/scored_file_comments").read()


def stream_weekly_ratios(
    spark: SparkSession,
    data_dir: str,
    landing: str,
    output: str,
    section: str = POLITICS_SECTION,
    threshold: float = COMMENT_THRESHOLD,
    min_comments: int = MIN_COMMENTS,
    pace: TriggerSettings = TriggerSettings(),
    classifier: SavedClassifier = SavedClassifier(),
    time_formats: Sequence[str] = STANDARD_FORMATS,
) -> DataFrame:
    """Update a section's weekly ratios from incoming comments, no matter how late they arrive."""
    comments = pace.read(spark, landing, NEWS_COMMENTS)
    inputs = Inputs(spark, data_dir)
    articles_df = stage_articles(inputs, output, time_formats)
    model = classifier.load(inputs)
    pace.run(
        spark,
        trends.build_weekly_ratios_writer(
            comments, articles_df, model, output, section, threshold, time_formats
        ),
    )
    weekly_ratios = WeeklyRatioStore(spark, f"{output}/streamed_weekly_ratios").read(
        min_comments
    )
    return weekly_ratios.select("week_start", "total_comments", *emotions.COLUMNS)


def stream_daily_keywords(
    spark: SparkSession,
    data_dir: str,
    landing: str,
    output: str,
    pace: TriggerSettings = TriggerSettings(),
    stop_words: Sequence[str] = STOP_WORDS,
    time_formats: Sequence[str] = STANDARD_FORMATS,
) -> DataFrame:
    """Update the daily keyword rankings from incoming comments to surface trending topics as they emerge."""
    comments = pace.read(spark, landing, NEWS_COMMENTS)
    articles_df = stage_articles(Inputs(spark, data_dir), output, time_formats)
    pace.run(
        spark,
        trends.build_daily_keywords_writer(
            comments, articles_df, output, stop_words, time_formats
        ),
    )
    return DailyKeywordStore(spark, f"{output}/streamed_daily_keywords").read()


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    landing: str,
    output: str,
    threshold: float = COMMENT_THRESHOLD,
    min_comments: int = MIN_COMMENTS,
    alpha: float = ALPHA,
    pace: TriggerSettings = TriggerSettings(),
    classifier: SavedClassifier = SavedClassifier(),
    time_formats: Sequence[str] = STANDARD_FORMATS,
) -> DataFrame:
    """Monitor all sections and emotions as comments arrive, and return the currently anomalous weeks."""
    comments = pace.read(spark, landing, NEWS_COMMENTS)
    inputs = Inputs(spark, data_dir)
    articles_df = stage_articles(inputs, output, time_formats)
    model = classifier.load(inputs)
    writer = trends.build_anomaly_alerts_writer(
        comments,
        articles_df,
        model,
        output,
        threshold,
        min_comments,
        alpha,
        time_formats,
    )
    pace.run(spark, writer)
    return Table(spark, f"{output}/open_alerts").read()
