"""Classifier training jobs. Model selection uses the validation split; the test split is held out for evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, lit

from moodtide import emotions
from moodtide.emotions import COMMENT_THRESHOLD, EVALUATION_THRESHOLD
from moodtide.functions import scores
from moodtide.models import metrics
from moodtide.models.converged import fit_to_convergence
from moodtide.models.epochs import (
    WEIGHT_DECAY,
    TrainingSettings,
    run_full_batch_epoch,
    train_epochs,
)
from moodtide.models.selection import select_best_epoch
from moodtide.models.token_model import TokenModel, explode_by_classifier
from moodtide.operators import labelled
from moodtide.operators.crawl import Crawl
from moodtide.plans.evaluation import evaluate_checkpoints
from moodtide.plans.scoring import score_section
from moodtide.session import materialize, resolve_output_dir, create_small_dataframe
from moodtide.sources.inputs import Inputs, filter_latest_epoch
from moodtide.sources.schemas import WEIGHT_COLUMNS
from moodtide.sources.tables import Table, publish

DECAY_CANDIDATES = (0.1, 0.01, 0.001)


def _materialize_examples(labelled_texts: DataFrame, *splits: str) -> DataFrame:
    """Encode the given splits and materialize them for reuse across training passes."""
    encoded = labelled.encode(labelled.remap_labels(labelled_texts, *splits))
    return materialize(
        encoded.select("text_id", "split", "tokens", "target", "emotion_ids")
    )


def train(
    labelled_texts: DataFrame,
    output: str,
    training: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train a classifier, log each epoch to ``training_log``, and return the weights saved as ``best_model``."""
    examples = _materialize_examples(labelled_texts, "train", "validation")
    return select_best_epoch(
        train_epochs(examples.filter("split = 'train'"), training),
        lambda weights: TokenModel.from_table(weights).with_token_logits(examples),
        output,
    )


def load_or_train_classifier(
    inputs: Inputs, output: str, training: TrainingSettings = TrainingSettings()
) -> TokenModel:
    """Load the model from the ``classifier`` table, training it first if needed."""
    model_table = Table(inputs.spark, f"{output}/classifier").stage(
        f"{inputs.fingerprint('labelled_texts')} {training}",
        lambda: train(inputs.labelled_texts(), output, training),
    )
    return TokenModel.from_table(model_table.read())


def publish_test_results(scored: DataFrame, output: str) -> DataFrame:
    """Write ``test_report`` from test texts with ``logits`` and return the prediction for each text."""
    scored = materialize(scored.select("text_id", "emotion_ids", "logits"))
    publish(metrics.summary_report(scored), f"{output}/test_report")
    predictions = scored.select(
        "text_id",
        "emotion_ids",
        scores.logits_to_probabilities("logits").alias("probs"),
    )
    return predictions.withColumn(
        "predicted_ids", scores.predicted_ids("probs", EVALUATION_THRESHOLD)
    )


def classifier_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train token weights on the labelled set and return predictions for the held-out test split.

    Writes ``training_log``, ``best_model`` (the best epoch on the validation split) and its ``test_report``.
    """
    texts = Inputs(spark, data_dir).labelled_texts()
    output = resolve_output_dir(spark, output)
    best_model = TokenModel.from_table(train(texts, output, training))
    return publish_test_results(
        best_model.with_logits(labelled.remap_labels(texts, "test"), "text"), output
    )


def trained_comment_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = COMMENT_THRESHOLD,
    training: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Load or train a classifier, score the comments in all sections, and write ``scored_comments``."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_dir(spark, output)
    scored = score_section(
        Crawl.read(inputs),
        load_or_train_classifier(inputs, output, training),
        None,
        threshold,
    )
    published = publish(scored, f"{output}/scored_comments")
    return published.select("comment_row", "section_code", "pred_labels", "pred_probs")


def classifier_converged_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    weight_decay: float = WEIGHT_DECAY,
) -> DataFrame:
    """Fit weights for all training tokens to convergence, write ``converged_model`` and return fit statistics.

    The objective and bias are null for an emotion with all-positive or all-negative labels, as no minimum exists.
    """
    fit = fit_to_convergence(
        _materialize_examples(Inputs(spark, data_dir).labelled_texts(), "train"),
        [weight_decay],
    )
    publish(
        fit.model.to_table(), f"{resolve_output_dir(spark, output)}/converged_model"
    )
    rows = [
        (
            i,
            fit.n_texts,
            fit.n_positive[i],
            fit.n_tokens,
            fit.objectives[i],
            fit.biases[i],
        )
        for i in emotions.IDS
    ]
    schema = "emotion_id int, n_texts bigint, n_positive bigint, n_tokens bigint, objective double, bias double"
    return create_small_dataframe(spark, rows, schema)


def classifier_decay_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    weight_decays: Sequence[float] = DECAY_CANDIDATES,
) -> DataFrame:
    """Fit one classifier per weight decay, log all runs to ``search_log`` and save the best as ``best_model``.

    Selects the run with the lowest validation loss, breaking ties by lowest ``run_id``.
    """
    output = resolve_output_dir(spark, output)
    examples = _materialize_examples(
        Inputs(spark, data_dir).labelled_texts(), "train", "validation"
    )
    candidates = fit_to_convergence(
        examples.filter("split = 'train'"), weight_decays
    ).model
    runs = list(enumerate(map(float, weight_decays), start=1))
    scored = explode_by_classifier(
        candidates.with_token_logits(examples), "run_id", [run_id for run_id, _ in runs]
    )
    losses = metrics.loss_log(metrics.evaluate(scored, "run_id", "split"), "run_id")
    log = materialize(
        create_small_dataframe(spark, runs, "run_id int, weight_decay double").join(
            losses, "run_id", "left"
        )
    )
    best_run_id = (
        log.orderBy(asc_nulls_last("validation_loss"), "run_id").first().run_id
    )
    publish(candidates.to_table(best_run_id - 1), f"{output}/best_model")
    return publish(
        log.withColumn("is_best", col("run_id") == best_run_id), f"{output}/search_log"
    )


def resume_training(
    labelled_texts: DataFrame, checkpoints: Table, target_epoch: int
) -> None:
    """Resume from the latest checkpoint and train through ``target_epoch``, appending a checkpoint per epoch."""
    (latest_epoch,) = checkpoints.read().agg(F.max("epoch")).first()
    if latest_epoch >= target_epoch:
        return
    examples = _materialize_examples(labelled_texts, "train")
    for epoch in range(latest_epoch + 1, target_epoch + 1):
        weights = run_full_batch_epoch(checkpoints.read([epoch - 1]), examples)
        checkpoints.append(weights.select(lit(epoch).alias("epoch"), "*"))


def classifier_training_resume(
    spark: SparkSession, data_dir: str, output: str | None = None, more_epochs: int = 3
) -> DataFrame:
    """Resume full-batch training from the latest checkpoint and return the losses and weight norm per epoch.

    New epochs are appended to the ``checkpoints`` table. The first epoch runs separately, then a second
    run resumes from its checkpoint, exactly as a later call with the same ``output`` would.
    """
    inputs = Inputs(spark, data_dir)
    texts = inputs.labelled_texts()
    initial_checkpoint = filter_latest_epoch(inputs.model_checkpoints())
    checkpoints = Table(
        spark, f"{resolve_output_dir(spark, output)}/checkpoints", "epoch"
    )
    if not checkpoints.exists():
        checkpoints.replace(initial_checkpoint)
    first_epoch = min(map(int, checkpoints.partitions()))
    resume_training(texts, checkpoints, first_epoch + min(1, more_epochs))
    resume_training(texts, checkpoints, first_epoch + more_epochs)

    weights = checkpoints.read()
    losses = metrics.loss_log(
        evaluate_checkpoints(weights, texts, "train", "validation"), "epoch"
    )
    sum_of_squares = " + ".join(f"{name} * {name}" for name in WEIGHT_COLUMNS)
    norms = weights.groupBy("epoch").agg(
        expr(f"sqrt(sum({sum_of_squares})) AS weight_norm")
    )
    return losses.join(norms, "epoch").select(
        "epoch", "train_loss", "validation_loss", "weight_norm"
    )
