"""Tests for multi-label metrics and best-checkpoint selection."""

import pytest

from moodtide.models import metrics
from moodtide.plans import evaluation
from moodtide.session import create_small_dataframe
from tests import odd_data
from tests.support import index_by_key, rows, stored


def test_classification_report_matches_hand_computed_metrics(spark):
    label_pairs = [([0, 2], [0]), ([1], [1, 2]), ([2], []), ([], [])]
    counts = metrics.confusion_counts(
        create_small_dataframe(
            spark, label_pairs, "emotion_ids array<int>, predicted_ids array<int>"
        )
    )
    report = index_by_key(metrics.classification_report(counts), "report_line")
    expected = {
        "Anger": (1, 1, 1, 1),
        "Anticipation": (1, 1, 1, 1),
        "Joy": (0, 0, 0, 2),
        "Disgust": (0, 0, 0, 0),
        "micro avg": (2 / 3, 1 / 2, 4 / 7, 4),
        "macro avg": (0.25, 0.25, 0.25, 4),
        "weighted avg": (0.5, 0.5, 0.5, 4),
        "samples avg": (0.375, 0.375, 1 / 3, 4),
    }
    assert len(report) == 12
    for name, values in expected.items():
        assert [
            report[name][column] for column in (*metrics.METRIC_COLUMNS, "support")
        ] == pytest.approx(values)
    assert (report["Joy"]["hamming_loss"], report["Joy"]["jaccard"]) == pytest.approx(
        (3 / 32, 0.25)
    )


def test_checkpoint_ties_resolve_to_earliest_epoch(spark, make_inputs, output):
    checkpoints = [
        (1, *odd_data.MODEL[0]),
        *((epoch, *row) for epoch in (2, 3) for row in odd_data.MODEL[:9]),
    ]
    folder = make_inputs(
        model_checkpoints=checkpoints, labelled_texts=odd_data.LABELLED_TEXTS[:320]
    )
    log = index_by_key(evaluation.checkpoint_validation_log(spark, folder), "epoch")
    assert [log[epoch]["is_new_best"] for epoch in (1, 2, 3)] == [True, True, False]
    (promoted,) = rows(evaluation.best_checkpoint_promotion(spark, folder, output))
    assert (promoted["epoch"], promoted["n_tokens"]) == (2, 8)
    assert {
        tuple(row.values()) for row in rows(stored(spark, output, "best_model"))
    } == set(odd_data.MODEL[:9])


def test_no_checkpoint_is_promoted_without_validation_data(
    spark, odd_dir, make_inputs, output
):
    folder = make_inputs(
        labelled_texts=[
            record for record in odd_data.LABELLED_TEXTS if record[1] != "validation"
        ]
    )
    (previous_best,) = rows(
        evaluation.best_checkpoint_promotion(spark, odd_dir, output)
    )
    assert not rows(evaluation.best_checkpoint_promotion(spark, folder, output))
    assert stored(spark, output, "best_model").count() == previous_best["n_tokens"] + 1
    for epoch in rows(evaluation.checkpoint_validation_log(spark, folder)):
        assert (
            epoch["train_loss"] > 0
            and epoch["validation_loss"] is None
            and epoch["is_new_best"] is False
        )
