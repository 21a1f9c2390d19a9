"""Jobs that score the crawl once and reuse the stored probabilities across analyses."""

from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from moodtide.models.saved import SavedClassifier
from moodtide.operators import anomalies, ratios
from moodtide.operators.anomalies import POLITICS_SECTION, Analysis
from moodtide.plans.evaluation import select_best_checkpoint
from moodtide.plans.scoring import comment_emotion_scoring
from moodtide.session import resolve_output_dir, create_small_dataframe
from moodtide.sources.inputs import Inputs
from moodtide.sources.schemas import SCORED_COMMENTS
from moodtide.sources.tables import publish, read_table

ECONOMY = "101"

# Politics section: disgust, and anger combined with disgust. Economy section: fear.
ROUTINE_ANALYSES = (
    Analysis(POLITICS_SECTION, ("Disgust",), 0.8),
    Analysis(POLITICS_SECTION, ("Anger", "Disgust"), 0.7),
    Analysis(ECONOMY, ("Fear",), 0.5),
)


def analyse_scores(
    spark: SparkSession, scores: str, output: str, analysis: Analysis = Analysis()
) -> DataFrame:
    """Flag anomalous weeks from the scored comments table at ``scores``, without loading the crawl or classifier.

    The threshold may differ from the one used to label the comments. The result is written under ``series``,
    in a path named after the section, emotions and threshold, so it does not overwrite other analyses.
    """
    section_comments = read_table(spark, scores, SCORED_COMMENTS).filter(
        col("section_code") == analysis.section
    )
    series = anomalies.flag_anomalies(
        ratios.aggregate_comments_by_week(section_comments, analysis.threshold),
        analysis,
    )
    series_name = "-".join(
        [
            quote(analysis.section, safe=""),
            *analysis.emotion_columns,
            str(analysis.threshold),
        ]
    )
    return publish(series, f"{output}/series/{series_name}")


def stored_score_analyses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Score all comments once into ``scored_comments``, and run the three routine analyses on that table.

    If no classifier is specified, the checkpoint with the best validation score is saved as ``best_model`` and used.
    If there are also no validation texts, no checkpoint can be selected and no comments are scored.
    """
    output = resolve_output_dir(spark, output)
    scores = f"{output}/scored_comments"
    default_paths = SavedClassifier()
    if classifier == default_paths:
        epoch, _, weights = select_best_checkpoint(Inputs(spark, data_dir))
        if epoch is not None:
            classifier = SavedClassifier(f"{output}/best_model")
            publish(weights, classifier.model)
    if classifier == default_paths:
        publish(create_small_dataframe(spark, [], SCORED_COMMENTS), scores)
    else:
        comment_emotion_scoring(
            spark, data_dir, output, section=None, classifier=classifier
        )

    columns = (
        "week_start",
        "total_comments",
        "ratio",
        "z_score",
        "is_z",
        "if_score",
        "is_if",
    )
    results = (
        analyse_scores(spark, scores, output, analysis).select(
            lit(analysis_no).alias("analysis_no"), *columns
        )
        for analysis_no, analysis in enumerate(ROUTINE_ANALYSES, start=1)
    )
    return reduce(DataFrame.union, results)
