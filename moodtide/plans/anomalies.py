"""Jobs that detect and explain anomalous weeks and articles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lit,
    when,
)

from moodtide.emotions import COMMENT_THRESHOLD
from moodtide.functions import scores
from moodtide.functions.numbers import percent
from moodtide.models.saved import SavedClassifier
from moodtide.operators import anomalies, forest, keywords, ratios
from moodtide.operators.anomalies import Analysis
from moodtide.operators.crawl import Crawl
from moodtide.operators.keywords import WEEKLY_TOP_K
from moodtide.operators.ranking import top_k
from moodtide.operators.ratios import MIN_COMMENTS
from moodtide.operators.zscore import ALPHA
from moodtide.plans.ratios import load_scored_crawl, compute_section_weekly_totals
from moodtide.session import materialize
from moodtide.sources.inputs import Inputs

ARTICLES_PER_WEEK = 10


def weekly_z_scores(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = Analysis(),
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Return the weekly ratio and its Z-score, flagging outliers both above and below the mean."""
    series = anomalies.compute_z_score_series(
        compute_section_weekly_totals(spark, data_dir, analysis, classifier), analysis
    )
    return series.select("week_start", "total_comments", "ratio", "z_score", "is_z")


def weekly_forest_scores(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = Analysis(),
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Return the weekly ratio and its Isolation Forest score, flagging the most anomalous 10% of weeks."""
    series = anomalies.flag_anomalies(
        compute_section_weekly_totals(spark, data_dir, analysis, classifier), analysis
    )
    return series.select("week_start", "ratio", "if_score", "is_if")


def combined_emotion_anomalies(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = Analysis(emotions=("Anger", "Disgust")),
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Return the combined weekly ratio of several emotions with each detector's score and flag, for plotting."""
    series = anomalies.flag_anomalies(
        compute_section_weekly_totals(spark, data_dir, analysis, classifier), analysis
    )
    detector_cols = ("z_score", "is_z", "if_score", "is_if", "is_anomaly")
    return series.select(
        "week_start", "series_name", *analysis.emotion_columns, "ratio", *detector_cols
    )


def anomaly_backtest(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = Analysis(),
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Backtest with an expanding window to show which anomalies a weekly run would detect immediately."""
    return anomalies.backtest(
        compute_section_weekly_totals(spark, data_dir, analysis, classifier), analysis
    )


def section_emotion_z_scan(
    spark: SparkSession,
    data_dir: str,
    threshold: float = COMMENT_THRESHOLD,
    min_comments: int = MIN_COMMENTS,
    alpha: float = ALPHA,
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Compute Z-scores for the weekly ratio of every emotion in every section."""
    weekly_totals = ratios.aggregate_crawl_by_week(
        load_scored_crawl(spark, data_dir, classifier), threshold
    )
    return anomalies.scan_z_scores(weekly_totals, min_comments, alpha)


def section_forest_scan(
    spark: SparkSession,
    data_dir: str,
    threshold: float = COMMENT_THRESHOLD,
    min_comments: int = MIN_COMMENTS,
    alpha: float = ALPHA,
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Fit an Isolation Forest per section and emotion, and report which ``detectors`` flag each week."""
    z_scores = section_emotion_z_scan(
        spark, data_dir, threshold, min_comments, alpha, classifier
    )
    series = z_scores.drop("total_comments", "z_score")
    is_z, is_if = col("is_z"), col("is_if")
    detectors = (
        when(is_z & is_if, "both")
        .when(is_z, "z")
        .when(is_if, "forest")
        .otherwise("none")
    )
    return forest.score_series(
        series, ["section_code", "emotion_id"], ["ratio"]
    ).withColumn("detectors", detectors)


def article_forest_outliers(
    spark: SparkSession,
    data_dir: str,
    threshold: float = COMMENT_THRESHOLD,
    min_comments: int = MIN_COMMENTS,
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Compute an outlier score from the eight emotion ratios of each article that meets ``min_comments``."""
    article_totals = ratios.aggregate_by_article(
        load_scored_crawl(spark, data_dir, classifier), threshold
    )
    articles = ratios.filter_by_min_comments(article_totals, min_comments)
    features = articles.select(
        "article_id", "total_comments", array(*ratios.ratio_columns()).alias("ratios")
    )
    return forest.score_population(features, "article_id", "ratios")


def anomaly_week_articles(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = Analysis(),
    k: int = ARTICLES_PER_WEEK,
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """For each week flagged by Z-score, return the top ``k`` articles by comments with the selected emotion.

    ``ratio_points`` is an article's contribution to the weekly ratio. With multiple emotions, their comment
    counts are reported separately and summed for ranking.
    """
    count_cols = [ratios.COMMENT_COUNT_COLUMNS[i] for i in analysis.emotion_ids]
    emotion_count = expr(" + ".join(count_cols))
    article_weeks = _materialize_article_weeks(spark, data_dir, analysis, classifier)
    flagged_weeks = (
        _build_z_series(article_weeks, analysis)
        .filter("is_z")
        .select("week_start", "total_comments")
    )
    # Safe to broadcast: at most one row per week. The weekly total replaces the article's as the ratio's denominator.
    candidates = (
        article_weeks.filter(emotion_count > 0)
        .drop("total_comments")
        .join(broadcast(flagged_weeks), "week_start")
    )
    contributions = candidates.select(
        "week_start",
        "article_id",
        "title",
        *count_cols,
        ratios.ratio(*analysis.emotion_ids).alias("ratio_points")
    )
    return top_k(
        contributions,
        k,
        ["week_start"],
        [emotion_count.desc(), "article_id"],
        "article_rank",
    )


def anomaly_week_surging_words(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = Analysis(),
    k: int = WEEKLY_TOP_K,
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """For each week flagged by Z-score, return the title words with far more comments than expected.

    A week's top keywords may be common in every week, whereas these words distinguish it from the others.
    As with the keywords, they are computed across all sections.
    """
    flagged_weeks = (
        weekly_z_scores(spark, data_dir, analysis, classifier)
        .filter("is_z")
        .select("week_start")
    )
    article_weeks = Crawl.read(Inputs(spark, data_dir)).per_article(
        col("comment_week").alias("week_start")
    )
    return keywords.find_surging_words(
        materialize(keywords.count_title_words(article_weeks, "week_start")),
        flagged_weeks,
        k,
    )


def viral_article_sensitivity(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = Analysis(),
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Compare weekly Z-scores with and without each week's most commented article.

    A week flagged only when that article is included reflects one article rather than the whole section.
    The ranking and ``article_share_pct`` use all comments, whether or not they have an emotion.
    ``rest_ratio`` and ``rest_z_score`` are null if the other articles have too few comments.
    """
    article_weeks = _materialize_article_weeks(spark, data_dir, analysis, classifier)
    ranked = top_k(
        article_weeks,
        1,
        ["week_start"],
        [desc("n_comments"), "article_id"],
        "article_rank",
    )
    # Safe to broadcast: one row per week.
    top_articles = broadcast(
        ranked.selectExpr(
            "week_start", "article_id", "title", "n_comments AS article_comments"
        )
    )
    rest_scores = _build_z_series(
        article_weeks.join(top_articles, ["week_start", "article_id"], "left_anti"),
        analysis,
    ).selectExpr(
        "week_start",
        "ratio AS rest_ratio",
        "z_score AS rest_z_score",
        "is_z AS rest_is_z",
    )
    comparison = (
        _build_z_series(article_weeks, analysis)
        .join(top_articles, "week_start")
        .join(rest_scores, "week_start", "left")
    )
    return comparison.select(
        "week_start",
        "article_id",
        "title",
        percent("article_comments", "n_comments").alias("article_share_pct"),
        "ratio",
        "z_score",
        "is_z",
        "rest_ratio",
        "rest_z_score",
        coalesce("rest_is_z", lit(False)).alias("rest_is_z"),
    )


def threshold_anomaly_sensitivity(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = Analysis(),
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Compute Z-scores at each of the three classification thresholds and count how many flag each week."""
    scored = load_scored_crawl(spark, data_dir, classifier, analysis.section)
    comments = scored.comments.select("*", scores.explode_thresholds())
    weekly_totals = ratios.aggregate_crawl_by_week(
        scored.with_comments(comments), "threshold", "threshold_pct"
    )
    n_flagging = count_if("is_z").over(Window.partitionBy("week_start")).cast("int")
    return anomalies.compute_z_score_series(
        weekly_totals, analysis, "threshold_pct"
    ).select(
        "threshold_pct",
        "week_start",
        "total_comments",
        "ratio",
        "z_score",
        "is_z",
        n_flagging.alias("n_flagging"),
    )


def _materialize_article_weeks(
    spark: SparkSession, data_dir: str, analysis: Analysis, classifier: SavedClassifier
) -> DataFrame:
    """Materialize the section's totals per article and week so its comments are scored only once."""
    scored = load_scored_crawl(spark, data_dir, classifier, analysis.section)
    return materialize(ratios.aggregate_by_article_week(scored, analysis.threshold))


def _build_z_series(article_weeks: DataFrame, analysis: Analysis) -> DataFrame:
    return anomalies.compute_z_score_series(
        ratios.roll_up(article_weeks, "section_code", "week_start"), analysis
    )
