"""Reports of weeks with anomalous emotion ratios and their top news keywords."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from moodtide.functions.numbers import format_percent
from moodtide.functions.text import STOP_WORDS
from moodtide.functions.times import STANDARD_FORMATS
from moodtide.models.epochs import TrainingSettings
from moodtide.models.saved import SavedClassifier, load_classifier
from moodtide.models.scoring import score_crawl
from moodtide.operators import anomalies, keywords, ratios
from moodtide.operators.anomalies import Analysis
from moodtide.operators.crawl import Crawl
from moodtide.plans.ingest import count_unreadable, ingest_articles, ingest_comments
from moodtide.plans.scoring import score_section
from moodtide.plans.training import load_or_train_classifier
from moodtide.session import resolve_output_dir
from moodtide.sources.inputs import Inputs
from moodtide.sources.tables import Table, publish


def report_from_csv(
    spark: SparkSession,
    articles_csv: str,
    comments_csv: str,
    output: str,
    model: str | None = None,
    encoder: str | None = None,
    analysis: Analysis = Analysis(),
    time_formats: Sequence[str] = STANDARD_FORMATS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Score the crawler's CSV files with a saved classifier and report the weeks flagged by either detector.

    Writes ``articles``, ``parsed_comments``, ``quarantined_comments``, ``scored_comments``, the
    full ``weekly_series`` with both flags, and the ``anomaly_summary`` for display. Keywords
    cover all sections, since sentiment in one section is often driven by news from another.

    The classifier is a weight table ``model``, an ``encoder`` directory, or an encoder with its head as ``model``.
    The job fails if either CSV input has no timestamp matching ``time_formats``.
    """
    classifier = load_classifier(spark, model, encoder)
    articles = ingest_articles(spark, articles_csv, output, time_formats)
    count_unreadable(articles.select("pub_datetime"), articles_csv, time_formats)
    comments = ingest_comments(spark, comments_csv, output, time_formats)
    count_unreadable(comments.select("comment_date"), comments_csv, time_formats)
    crawl = Crawl.of(articles, comments)
    scored = publish(
        score_section(crawl, classifier, analysis.section, analysis.threshold),
        f"{output}/scored_comments",
    )
    series = _publish_series(
        ratios.aggregate_comments_by_week(scored, analysis.threshold),
        crawl,
        analysis,
        output,
        stop_words,
    )
    return series.filter("is_anomaly").select(
        "week_start", "ratio", "is_z", "is_if", "top_keywords"
    )


def anomaly_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    analysis: Analysis = Analysis(),
    classifier: SavedClassifier = SavedClassifier(),
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the flagged weeks for display, with a formatted percentage, a marker per detector and keywords.

    This is the cheapest way to build the report, since no comment-level table is written or shuffled.
    """
    inputs = Inputs(spark, data_dir)
    output = resolve_output_dir(spark, output)
    crawl = Crawl.read(inputs)
    scored = score_crawl(crawl, classifier.load(inputs), analysis.section)
    series = _publish_series(
        ratios.aggregate_crawl_by_week(scored, analysis.threshold),
        crawl,
        analysis,
        output,
        stop_words,
    )
    return anomalies.summarise_anomalies(series)


def _publish_series(
    weekly_totals: DataFrame,
    crawl: Crawl,
    analysis: Analysis,
    output: str,
    stop_words: Sequence[str],
) -> DataFrame:
    daily_keywords = keywords.get_daily_top_words(
        crawl.per_article("comment_day"), stop_words=stop_words
    )
    flagged = anomalies.flag_anomalies(weekly_totals, analysis)
    series = publish(
        keywords.with_top_keywords(flagged, daily_keywords), f"{output}/weekly_series"
    )
    publish(anomalies.summarise_anomalies(series), f"{output}/anomaly_summary")
    return series.orderBy("week_start")


def z_anomaly_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    analysis: Analysis = Analysis(),
    classifier: SavedClassifier = SavedClassifier(),
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Report the weeks flagged by Z-score, materialising each stage so that an interrupted run can resume.

    A completed stage is reused if its inputs and settings are unchanged. Changing ``alpha`` or the
    emotions therefore does not rerun scoring, and changing the model does not rerun the join.
    """
    inputs, output = Inputs(spark, data_dir), resolve_output_dir(spark, output)
    crawl = Crawl.stored(inputs, output) or Crawl.store(inputs, output)
    crawl_fingerprint = Crawl.fingerprint(inputs, output)
    scorer = classifier.load(inputs)
    score_fingerprint = f"{crawl_fingerprint} {scorer.fingerprint()} {analysis.section} {analysis.threshold}"

    def load_or_build_stage(
        name: str, fingerprint: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        return Table(spark, f"{output}/{name}").stage(fingerprint, build).read()

    def build_daily_keywords() -> DataFrame:
        return keywords.get_daily_top_words(
            crawl.per_article("comment_day"), stop_words=stop_words
        )

    def build_scored_comments() -> DataFrame:
        return score_section(crawl, scorer, analysis.section, analysis.threshold)

    def build_weekly_ratios() -> DataFrame:
        return ratios.aggregate_comments_by_week(scored, analysis.threshold).select(
            "*", *ratios.ratio_columns()
        )

    daily_keywords = load_or_build_stage(
        "daily_keywords",
        f"{crawl_fingerprint} {sorted(set(stop_words))}",
        build_daily_keywords,
    )
    scored = load_or_build_stage(
        "scored_comments", score_fingerprint, build_scored_comments
    )
    weekly_ratios = load_or_build_stage(
        "weekly_ratios", score_fingerprint, build_weekly_ratios
    )

    flagged = (
        anomalies.compute_z_score_series(weekly_ratios, analysis)
        .filter("is_z")
        .withColumn("ratio_text", format_percent("ratio"))
    )
    summary = keywords.with_top_keywords(flagged, daily_keywords).select(
        "week_start", "total_comments", "ratio", "z_score", "ratio_text", "top_keywords"
    )
    return publish(summary.orderBy("week_start"), f"{output}/z_summary").orderBy(
        "week_start"
    )


def train_then_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    analysis: Analysis = Analysis(),
    training: TrainingSettings = TrainingSettings(),
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Train a classifier, score the crawl with it and return the full weekly series with both anomaly flags.

    Training is skipped if ``output`` already contains the fully trained classifier. The flagged weeks
    are written to ``anomaly_summary``.
    """
    inputs = Inputs(spark, data_dir)
    output = resolve_output_dir(spark, output)
    crawl = Crawl.read(inputs)
    scored = score_crawl(
        crawl, load_or_train_classifier(inputs, output, training), analysis.section
    )
    series = _publish_series(
        ratios.aggregate_crawl_by_week(scored, analysis.threshold),
        crawl,
        analysis,
        output,
        stop_words,
    )
    return series.select(
        "week_start",
        "n_comments",
        "total_comments",
        "ratio",
        "is_z",
        "is_if",
        "top_keywords",
    )
