"""Tests for epoch-based training and fitting to convergence: held-out quality, optimality, logging and resuming."""

import numpy as np
import pytest

from moodtide import emotions
from moodtide.models import converged, mean_loss
from moodtide.models.epochs import TrainingSettings, train_epochs
from moodtide.models.selection import select_best_epoch
from moodtide.models.token_model import TokenModel
from moodtide.operators import labelled
from moodtide.plans import training
from moodtide.session import create_small_dataframe
from moodtide.sources import schemas
from moodtide.sources.inputs import Inputs
from tests import brute_force, odd_data
from tests.quality import assert_labels_agree, assert_beats_baseline
from tests.support import (
    Stopped,
    assert_same_rows,
    index_by_key,
    rows,
    inject_commit_failure,
    stored,
)


@pytest.fixture(scope="module")
def examples(spark, odd_dir):
    return labelled.encode(
        labelled.remap_labels(Inputs(spark, odd_dir).labelled_texts())
    )


@pytest.fixture(scope="module")
def regression(examples):
    return brute_force.ReferenceLogisticRegression(
        rows(examples.filter("split = 'train'"))
    )


def get_emotion_weights(model, regression, emotion_id):
    weights_by_token = index_by_key(model, "token")
    assert weights_by_token.keys() == set(regression.tokens)
    return np.array(
        [
            weights_by_token[token][schemas.WEIGHT_COLUMNS[emotion_id]]
            for token in regression.tokens
        ]
    )


@pytest.mark.parametrize("folder", ["data_dir", "large_dir"])
def test_training_beats_baseline_logs_epochs_and_predicts_with_saved_model(
    spark, request, folder, output
):
    folder = request.getfixturevalue(folder)
    predictions = rows(training.classifier_training(spark, folder, output))
    assert_beats_baseline(predictions, folder)
    assert (
        len(index_by_key(stored(spark, output, "training_log"), "epoch", "report_line"))
        == 3 * 12
    )
    assert {row["n_texts"] for row in rows(stored(spark, output, "test_report"))} == {
        len(predictions)
    }

    saved_model = [
        tuple(row.values()) for row in rows(stored(spark, output, "best_model"))
    ]
    text = index_by_key(Inputs(spark, folder).labelled_texts(), "text_id")[
        predictions[0]["text_id"]
    ]["text"]
    assert predictions[0]["probs"] == pytest.approx(
        brute_force.probabilities(saved_model, text)
    )


def test_retrained_model_agrees_with_saved_model_on_comment_labels(spark, data_dir):
    assert_labels_agree(training.trained_comment_scoring(spark, data_dir), data_dir)


def test_model_is_independent_of_test_split_and_row_order(spark, tmp_path):
    settings = TrainingSettings(epochs=1)
    all_texts_df = create_small_dataframe(
        spark, odd_data.LABELLED_TEXTS, schemas.LABELLED_TEXTS
    )
    non_test_df = all_texts_df.filter("split != 'test'").repartition(5)
    expected = training.train(all_texts_df, f"{tmp_path}/all", settings)
    assert_same_rows(
        training.train(non_test_df, f"{tmp_path}/others", settings), expected
    )


def test_training_assigns_highest_weight_to_each_emotion_token(examples):
    *_, weights_df = train_epochs(examples.filter("split = 'train'"))
    weight_rows = rows(weights_df.filter("token != '<bias>'"))
    assert (
        tuple(
            max(weight_rows, key=lambda row: row[column])["token"]
            for column in schemas.WEIGHT_COLUMNS
        )
        == odd_data.EMOTION_TOKENS
    )


def test_learns_rare_token_in_large_dataset_regardless_of_partitioning(spark):
    def train_weights(n_partitions):
        examples_df = spark.range(80_000, numPartitions=n_partitions).selectExpr(
            "array(concat('a', id % 97), concat('b', id % 1009), IF(id % 2000 = 1, 'rare', 'usual')) AS tokens",
            "array_repeat(double(id % 2000 = 1 OR pmod(xxhash64(id), 10) = 0), 8) AS target",
        )
        *_, weights_df = train_epochs(examples_df)
        return rows(weights_df)

    single_partition_weights = train_weights(1)
    assert_same_rows(train_weights(23), single_partition_weights)
    assert (
        min(
            brute_force.probabilities(
                [tuple(row.values()) for row in single_partition_weights], "a1 b1 rare"
            )
        )
        > 0.85
    )


def test_best_model_is_replaced_only_on_strict_improvement(spark, examples, output):
    base_weights = odd_data.MODEL[:8]
    unseen_token_row = ("없는말", *[1.0] * 8)
    models = (
        base_weights[:2],
        base_weights,
        [*base_weights, unseen_token_row],
        base_weights[:1],
    )
    epoch_dfs = [
        create_small_dataframe(spark, model, schemas.EMOTION_MODEL) for model in models
    ]
    best_model_df = select_best_epoch(
        epoch_dfs,
        lambda weights_df: TokenModel.from_table(weights_df).with_token_logits(
            examples
        ),
        output,
    )
    assert_same_rows(best_model_df, epoch_dfs[1])
    log_rows = rows(stored(spark, output, "training_log"))
    assert {(row["epoch"], row["is_new_best"]) for row in log_rows} == {
        (1, True),
        (2, True),
        (3, False),
        (4, False),
    }


def test_converged_fit_minimizes_objective_and_saves_model(
    spark, odd_dir, regression, output
):
    fits = index_by_key(
        training.classifier_converged_fit(spark, odd_dir, output), "emotion_id"
    )
    saved_model = rows(stored(spark, output, "converged_model"))
    for i in emotions.IDS:
        weights = get_emotion_weights(saved_model, regression, i)
        assert fits[i]["objective"] == pytest.approx(
            regression.lowest_objective(i, 0.01), rel=1e-4
        )
        assert fits[i]["objective"] == pytest.approx(
            regression.objective(weights, i, 0.01)
        )
        assert fits[i]["bias"] == weights[-1]
        assert (fits[i]["n_positive"], fits[i]["n_tokens"]) == (
            regression.targets[:, i].sum(),
            len(weights) - 1,
        )


def test_fit_minimizes_objective_when_vocabulary_exceeds_broadcast_limit(
    examples, regression
):
    fit = converged.fit_to_convergence(
        examples.filter("split = 'train'"), [0.1], max_broadcast_weights=8 * 15
    )
    weight_rows = rows(fit.model.to_table())
    assert fit.n_tokens > 15
    for i in emotions.IDS:
        assert fit.objectives[i] == pytest.approx(
            regression.lowest_objective(i, 0.1), rel=1e-4
        )
        assert fit.objectives[i] == pytest.approx(
            regression.objective(
                get_emotion_weights(weight_rows, regression, i), i, 0.1
            )
        )


def test_gradients_aggregate_correctly_across_tasks(examples, regression, monkeypatch):
    monkeypatch.setattr(mean_loss, "EXAMPLES_PER_TASK", 30)
    monkeypatch.setattr(mean_loss, "TASKS_PER_BLOCK", 2)
    fit = converged.fit_to_convergence(examples.filter("split = 'train'"), [0.1])
    expected_objectives = [regression.lowest_objective(i, 0.1) for i in emotions.IDS]
    assert fit.objectives == pytest.approx(expected_objectives, rel=1e-4)


def test_emotion_with_constant_label_has_null_objective_and_bias(spark, make_inputs):
    input_dir = make_inputs(
        labelled_texts=[
            ("a", "train", "화난다 역겹다", [0, 9]),
            ("b", "train", None, [0]),
        ]
    )
    fits = index_by_key(
        training.classifier_converged_fit(spark, input_dir), "emotion_id"
    )
    assert [
        i
        for i, fit in fits.items()
        if fit["objective"] is not None or fit["bias"] is not None
    ] == [7]


def test_weight_decay_search_selects_lowest_validation_loss(
    spark, odd_dir, regression, output
):
    runs = rows(training.classifier_decay_search(spark, odd_dir, output))
    for run in runs:
        optimal_weights = [
            regression.minimum(i, run["weight_decay"]) for i in emotions.IDS
        ]
        losses = [
            regression.objective(weights, i, 0)
            for i, weights in enumerate(optimal_weights)
        ]
        assert run["train_loss"] == pytest.approx(np.mean(losses), rel=0.005)
    best_run = min(runs, key=lambda run: run["validation_loss"])
    assert len(runs) == 3 and [run for run in runs if run["is_best"]] == [best_run]
    saved_weights = get_emotion_weights(
        stored(spark, output, "best_model"), regression, 7
    )
    assert saved_weights == pytest.approx(
        regression.minimum(7, best_run["weight_decay"]), abs=0.05
    )


def test_resume_after_failed_checkpoint_commit_matches_uninterrupted_run(
    spark, odd_dir, output, monkeypatch
):
    training.classifier_training_resume(spark, odd_dir, output, more_epochs=1)
    inject_commit_failure(monkeypatch, "checkpoints")
    with pytest.raises(Stopped):
        training.classifier_training_resume(spark, odd_dir, output)
    resumed_df = training.classifier_training_resume(spark, odd_dir, output)
    assert_same_rows(resumed_df, training.classifier_training_resume(spark, odd_dir))
    assert (
        stored(spark, output, "checkpoints").schema
        == Inputs(spark, odd_dir).model_checkpoints().schema
    )
