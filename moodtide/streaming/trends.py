"""Ratios, keywords and alerts, updated incrementally from a stream of raw comments.

Running totals are kept in tables rather than the state store. This lets each micro-batch pre-aggregate
its comments before joining to articles, as the batch jobs do, which avoids skew from viral
articles. In all jobs ``articles`` is the typed article table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, inline, isnull, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from moodtide.emotions import COMMENT_THRESHOLD
from moodtide.functions.text import STOP_WORDS
from moodtide.functions.times import STANDARD_FORMATS
from moodtide.models.scoring import Classifier
from moodtide.operators import anomalies
from moodtide.operators.anomalies import POLITICS_SECTION
from moodtide.operators.crawl import Crawl
from moodtide.operators.ratios import MIN_COMMENTS
from moodtide.operators.zscore import ALPHA
from moodtide.plans.incremental import DailyKeywordStore, WeeklyRatioStore
from moodtide.session import materialize
from moodtide.sources.records import clean_comments
from moodtide.sources.tables import BatchId, Table
from moodtide.streaming.connect import build_foreach_batch_writer

ALERT_KEY_COLUMNS = ["section_code", "emotion_id", "week_start"]
ALERT_VALUE_COLUMNS = ["total_comments", "ratio", "z_score"]


def build_weekly_ratios_writer(
    raw_comments: DataFrame,
    articles: DataFrame,
    classifier: Classifier,
    output: str,
    section: str | None = POLITICS_SECTION,
    threshold: float = COMMENT_THRESHOLD,
    time_formats: Sequence[str] = STANDARD_FORMATS,
) -> DataStreamWriter:
    """Build a writer that upserts affected weeks into the :class:`WeeklyRatioStore` ``streamed_weekly_ratios``."""
    store = WeeklyRatioStore(
        raw_comments.sparkSession, f"{output}/streamed_weekly_ratios"
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        store.add(
            Crawl.of(articles, batch_df), classifier, batch_id, section, threshold
        )

    return build_foreach_batch_writer(
        clean_comments(raw_comments, time_formats),
        f"{output}/progress/weekly_ratios",
        process_batch,
    )


def build_daily_keywords_writer(
    raw_comments: DataFrame,
    articles: DataFrame,
    output: str,
    stop_words: Sequence[str] = STOP_WORDS,
    time_formats: Sequence[str] = STANDARD_FORMATS,
) -> DataStreamWriter:
    """Build a writer that replaces affected rankings in the :class:`DailyKeywordStore` ``streamed_daily_keywords``."""
    store = DailyKeywordStore(
        raw_comments.sparkSession,
        f"{output}/streamed_daily_keywords",
        stop_words=stop_words,
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        store.add(Crawl.of(articles, batch_df), batch_id)

    comments = clean_comments(raw_comments, time_formats).select(
        "article_id", "comment_date"
    )
    return build_foreach_batch_writer(
        comments, f"{output}/progress/daily_keywords", process_batch
    )


def build_anomaly_alerts_writer(
    raw_comments: DataFrame,
    articles: DataFrame,
    classifier: Classifier,
    output: str,
    threshold: float = COMMENT_THRESHOLD,
    min_comments: int = MIN_COMMENTS,
    alpha: float = ALPHA,
    time_formats: Sequence[str] = STANDARD_FORMATS,
) -> DataStreamWriter:
    """Build a writer that keeps ``open_alerts`` in sync with the anomalous weeks of every section and emotion.

    New comments shift a series' mean and standard deviation, so all weeks are re-evaluated from their stored
    counts after each batch. ``alert_changes`` logs each alert that was raised, updated or withdrawn.
    """
    spark = raw_comments.sparkSession
    store = WeeklyRatioStore(spark, f"{output}/alert_tallies")
    alerts = Table(spark, f"{output}/open_alerts")
    changes = Table(spark, f"{output}/alert_changes")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if alerts.has_applied(batch_id):
            return
        store.add(
            Crawl.of(articles, batch_df), classifier, batch_id, threshold=threshold
        )
        z_scores = anomalies.scan_z_scores(
            store.read(min_comments), min_comments, alpha
        )
        current = materialize(z_scores.filter("is_z").drop("is_z"))
        previous = alerts.read() if alerts.exists() else current.filter("false")
        changes.append(
            _diff_alerts(previous, current).withColumn(
                "batch_no", lit(batch_id.number)
            ),
            batch_id,
        )
        alerts.replace(current, batch_id)

    return build_foreach_batch_writer(
        clean_comments(raw_comments, time_formats),
        f"{output}/progress/anomaly_alerts",
        process_batch,
    )


def _diff_alerts(previous: DataFrame, current: DataFrame) -> DataFrame:
    old = previous.select(*ALERT_KEY_COLUMNS, struct(*ALERT_VALUE_COLUMNS).alias("old"))
    new = current.select(*ALERT_KEY_COLUMNS, struct(*ALERT_VALUE_COLUMNS).alias("new"))
    change_type = (
        when(isnull("old"), "raised")
        .when(isnull("new"), "withdrawn")
        .otherwise("updated")
    )
    changed = old.join(new, ALERT_KEY_COLUMNS, "full").filter("NOT old <=> new")
    return changed.select(
        *ALERT_KEY_COLUMNS,
        change_type.alias("change"),
        inline(array(coalesce("new", "old"))),
    )
