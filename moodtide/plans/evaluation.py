"""Evaluation of saved classifiers on the labelled dataset."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    zeroifnull,
)

from moodtide.emotions import EVALUATION_THRESHOLD
from moodtide.functions.labels import emotion_names
from moodtide.functions.numbers import percent
from moodtide.functions.scores import (
    explode_thresholds,
    predicted_ids,
    logits_to_probabilities,
)
from moodtide.models import metrics
from moodtide.models.saved import SavedClassifier
from moodtide.models.token_model import BIAS_TOKEN, TokenModel, explode_by_classifier
from moodtide.operators import labelled
from moodtide.operators.ranking import top_k
from moodtide.session import materialize, resolve_output_dir
from moodtide.sources.inputs import Inputs
from moodtide.sources.tables import publish

NO_EMOTION = "none"


def evaluate_checkpoints(
    checkpoints: DataFrame, labelled_texts: DataFrame, *splits: str
) -> DataFrame:
    """Return one row of confusion counts per ``epoch`` and split, with nulls for empty splits.

    All epochs are scored in a single pass, so each text is read and tokenized once.
    """
    epochs_df = checkpoints.select("epoch").distinct()
    epochs = sorted(epoch for (epoch,) in epochs_df.collect())
    if not epochs:
        raise ValueError("there is no checkpoint to evaluate")
    model = TokenModel.side_by_side(
        [checkpoints.filter(col("epoch") == epoch) for epoch in epochs]
    )
    scored = model.with_logits(labelled.remap_labels(labelled_texts, *splits), "text")
    counts = metrics.evaluate(
        explode_by_classifier(scored, "epoch", epochs), "epoch", "split"
    )
    return epochs_df.withColumn("split", explode(lit(list(splits)))).join(
        counts, ["epoch", "split"], "left"
    )


def select_best_checkpoint(
    inputs: Inputs,
) -> tuple[int | None, float | None, DataFrame]:
    """Return the epoch, loss and weights of the checkpoint with the lowest validation loss.

    Ties go to the earliest epoch. The epoch and loss are None if the validation split is empty.
    """
    checkpoints = inputs.model_checkpoints()
    losses = (
        evaluate_checkpoints(checkpoints, inputs.labelled_texts(), "validation")
        .select("epoch", "loss")
        .dropna()
    )
    epoch, loss = losses.orderBy("loss", "epoch").first() or (None, None)
    return epoch, loss, checkpoints.filter(col("epoch") == epoch).drop("epoch")


def _score_split(inputs: Inputs, classifier: SavedClassifier, split: str) -> DataFrame:
    """Remap the labels of a split and add the classifier's ``logits`` for each text."""
    return classifier.load(inputs).with_logits(
        labelled.remap_labels(inputs.labelled_texts(), split), "text"
    )


def classifier_test_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Evaluate a saved classifier on the test split and write the result to ``test_report``."""
    scored = _score_split(Inputs(spark, data_dir), classifier, "test")
    return publish(
        metrics.summary_report(scored),
        f"{resolve_output_dir(spark, output)}/test_report",
    )


def emotion_confusions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Count confused emotion pairs on the test split and write misclassified texts to ``mislabelled_texts``.

    A text counts once per (false negative, false positive) pair, with 'none' if either side is empty.
    Percentages are relative to all test texts, so they need not sum to 100.
    """
    inputs = Inputs(spark, data_dir)
    scored = _score_split(inputs, classifier, "test").withColumn(
        "probs", logits_to_probabilities("logits")
    )
    compared = scored.withColumn(
        "predicted", predicted_ids("probs", EVALUATION_THRESHOLD)
    ).select(
        "text_id",
        "text",
        emotion_names(array_except("emotion_ids", "predicted")).alias("missed"),
        emotion_names(array_except("predicted", "emotion_ids")).alias("extra"),
    )
    compared = materialize(compared)
    misclassified = compared.filter("size(missed) + size(extra) > 0")
    pairs = publish(
        misclassified, f"{resolve_output_dir(spark, output)}/mislabelled_texts"
    )
    for error_column in ("missed", "extra"):
        pairs = pairs.withColumn(f"{error_column}_emotion", explode_outer(error_column))
    counts = (
        pairs.groupBy("missed_emotion", "extra_emotion")
        .agg(count("*").alias("n_texts"))
        .fillna(NO_EMOTION)
    )
    return counts.withColumn("share_pct", percent("n_texts", lit(compared.count())))


def checkpoint_validation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return losses and validation metrics per checkpoint, flagging each new lowest validation loss."""
    inputs = Inputs(spark, data_dir)
    counts = evaluate_checkpoints(
        inputs.model_checkpoints(), inputs.labelled_texts(), "train", "validation"
    )
    prior_epochs = Window.orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    best_prior_loss = coalesce(
        F.min("validation_loss").over(prior_epochs), lit(float("inf"))
    )
    is_new_best = coalesce(col("validation_loss") < best_prior_loss, lit(False))
    return metrics.loss_log(counts, "epoch").withColumn("is_new_best", is_new_best)


def checkpoint_emotion_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checkpoint's validation classification report, to track per-emotion metrics across epochs."""
    inputs = Inputs(spark, data_dir)
    counts = evaluate_checkpoints(
        inputs.model_checkpoints(), inputs.labelled_texts(), "validation"
    )
    return metrics.classification_report(counts).select(
        "epoch", "report_line", *metrics.METRIC_COLUMNS, "support"
    )


def threshold_comparison(
    spark: SparkSession, data_dir: str, classifier: SavedClassifier = SavedClassifier()
) -> DataFrame:
    """Compare per-emotion confusion counts and metrics at thresholds 0.5, 0.7 and 0.8 on the validation split."""
    scored = _score_split(Inputs(spark, data_dir), classifier, "validation")
    counts = metrics.evaluate(
        scored.select("*", explode_thresholds()), "threshold_pct", threshold="threshold"
    )
    threshold_counts = (
        spark.range(1)
        .select(explode_thresholds())
        .join(counts, "threshold_pct", "left")
    )
    return metrics.metrics_by_emotion(threshold_counts, "threshold_pct")


def best_emotion_thresholds(
    spark: SparkSession, data_dir: str, classifier: SavedClassifier = SavedClassifier()
) -> DataFrame:
    """Find the threshold, in whole percent, that maximizes each emotion's F1 on the validation split.

    This shows the cost of using a single global threshold. Ties go to the higher threshold.
    """
    curves = metrics.threshold_curves(
        _score_split(Inputs(spark, data_dir), classifier, "validation")
    )
    return top_k(
        curves, 1, ["emotion_id"], [desc("f1_score"), desc("threshold_pct")], "rank"
    ).drop("rank")


def best_checkpoint_promotion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the checkpoint with the lowest validation loss as ``best_model`` and evaluate it on the test split.

    Ties go to the earliest epoch. If the validation split is empty, nothing is promoted and the result is empty.
    """
    inputs = Inputs(spark, data_dir)
    texts = inputs.labelled_texts()
    epoch, loss, weights = select_best_checkpoint(inputs)
    if epoch is not None:
        weights = publish(weights, f"{resolve_output_dir(spark, output)}/best_model")

    test_metrics = metrics.evaluate(
        TokenModel.from_table(weights).with_logits(
            labelled.remap_labels(texts, "test"), "text"
        )
    )
    return test_metrics.select(
        lit(epoch).cast("int").alias("epoch"),
        lit(loss).cast("double").alias("validation_loss"),
        weights.agg(count_if(col("token") != BIAS_TOKEN)).scalar().alias("n_tokens"),
        col("n_texts").alias("n_test_texts"),
        zeroifnull("hamming_loss").alias("test_hamming_loss"),
        zeroifnull("jaccard").alias("test_jaccard"),
    ).filter("epoch IS NOT NULL")
