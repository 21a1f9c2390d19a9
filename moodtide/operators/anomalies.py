"""Detect and summarise anomalies in weekly emotion counts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    lit,
    percentile,
    row_number,
    struct,
)

from moodtide.emotions import COLUMNS, COMMENT_THRESHOLD, NAMES, resolve_ids
from moodtide.functions.numbers import check_mark, format_percent
from moodtide.operators import ratios
from moodtide.operators.forest import ForestSettings, score_series
from moodtide.operators.zscore import ALPHA, with_z_scores
from moodtide.session import get_shuffle_partitions

POLITICS_SECTION = "100"


@dataclass(frozen=True)
class Analysis:
    """Section, emotions and thresholds for anomaly detection. Invalid values fail on construction."""

    section: str = POLITICS_SECTION
    emotions: Sequence[str] = ("Disgust",)
    threshold: float = COMMENT_THRESHOLD
    min_comments: int = ratios.MIN_COMMENTS
    alpha: float = ALPHA
    forest: ForestSettings = ForestSettings()

    def __post_init__(self) -> None:
        resolve_ids(self.emotions)
        if not (0 <= self.threshold <= 1 and 0 < self.alpha < 1):
            raise ValueError("threshold and alpha must be probabilities")

    @property
    def emotion_ids(self) -> tuple[int, ...]:
        return resolve_ids(self.emotions)

    @property
    def emotion_columns(self) -> list[str]:
        return [COLUMNS[i] for i in self.emotion_ids]

    @property
    def series_name(self) -> str:
        return "+".join(NAMES[i] for i in self.emotion_ids) + " ratio"


def compute_z_score_series(
    weekly_counts: DataFrame, settings: Analysis, *by: str
) -> DataFrame:
    """Compute the selected emotions' ratios, their sum ``ratio`` and its Z-score for weeks with enough comments."""
    series = ratios.filter_by_min_comments(weekly_counts, settings.min_comments).select(
        *by,
        "section_code",
        "week_start",
        "n_comments",
        "total_comments",
        *(ratios.ratio(i).alias(COLUMNS[i]) for i in settings.emotion_ids),
        ratios.ratio(*settings.emotion_ids).alias("ratio"),
    )
    return with_z_scores(series, ["section_code", *by], alpha=settings.alpha)


def flag_anomalies(weekly_counts: DataFrame, settings: Analysis) -> DataFrame:
    """Return the weekly series with Z-score and Isolation Forest anomaly flags.

    The Z-score uses the sum of the selected emotions' ratios; the forest uses each ratio as a feature.
    """
    series = compute_z_score_series(weekly_counts, settings)
    scored = score_series(
        series, ["section_code"], sorted(settings.emotion_columns), settings.forest
    )
    return scored.withColumns(
        {"series_name": lit(settings.series_name), "is_anomaly": expr("is_z OR is_if")}
    )


def backtest(weekly_counts: DataFrame, settings: Analysis) -> DataFrame:
    """Compute point-in-time anomaly flags over an expanding window, plus ``is_z_hindsight`` from the full series.

    ``if_cut`` is the forest score threshold a week had to exceed. Windows are bounded at one row per calendar week.
    """
    features = sorted(settings.emotion_columns)
    window_keys = ["section_code", "as_of"]
    expanding_window = Window.partitionBy("section_code").orderBy("week_start")
    histories = compute_z_score_series(weekly_counts, settings).select(
        "section_code",
        col("week_start").alias("as_of"),
        col("is_z").alias("is_z_hindsight"),
        row_number().over(expanding_window).alias("n_weeks"),
        collect_list(struct("week_start", "ratio", *features))
        .over(expanding_window)
        .alias("weeks"),
    )
    # Only a few thousand rows, but each fits a forest. Set the partition count so they don't all run in one task.
    repartitioned = histories.repartition(
        get_shuffle_partitions(histories.sparkSession), *window_keys
    )
    scored = score_series(
        repartitioned.select("*", inline("weeks")).drop("weeks"),
        window_keys,
        features,
        settings.forest,
    )
    threshold = percentile("if_score", 1 - settings.forest.contamination).over(
        Window.partitionBy(*window_keys)
    )
    as_of_scores = (
        with_z_scores(scored, window_keys, alpha=settings.alpha)
        .withColumn("if_cut", threshold)
        .filter("week_start = as_of")
    )
    forest_columns = ("if_score", "if_cut", expr("if_score > if_cut AS is_if"))
    return as_of_scores.select(
        "week_start",
        "ratio",
        "n_weeks",
        "z_score",
        "is_z",
        *forest_columns,
        "is_z_hindsight",
    )


def scan_z_scores(
    weekly_counts: DataFrame,
    min_comments: int = ratios.MIN_COMMENTS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compute Z-scores separately for each section and emotion."""
    weeks = ratios.filter_by_min_comments(weekly_counts, min_comments)
    series = ratios.by_emotion(
        weeks, "section_code", "week_start", "total_comments"
    ).select("section_code", "emotion_id", "week_start", "total_comments", "ratio")
    return with_z_scores(series, ["section_code", "emotion_id"], alpha=alpha)


def summarise_anomalies(series: DataFrame) -> DataFrame:
    """Return the flagged weeks in date order with display columns. ``series`` must include ``top_keywords``."""
    flagged = series.filter("is_anomaly").select(
        "week_start",
        "series_name",
        "ratio",
        "is_z",
        "is_if",
        format_percent("ratio").alias("ratio_text"),
        check_mark(col("is_z")).alias("z_mark"),
        check_mark(col("is_if")).alias("if_mark"),
        "top_keywords",
    )
    return flagged.orderBy("week_start")
