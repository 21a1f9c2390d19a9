"""Minimum quality checks for trained classifiers on held-out texts."""

import numpy as np

from moodtide.emotions import KOREAN_NAMES
from moodtide.plans import labelled_set_sql, scoring_sql
from tests.support import index_by_key, run_sql


def assert_beats_baseline(predictions, data_dir):
    """Assert that predictions cover the test split and clearly beat a baseline of training-set label frequencies."""
    examples_by_id = index_by_key(
        run_sql(data_dir, labelled_set_sql.TRAINING_EXAMPLE_ENCODING), "text_id"
    )
    predictions_by_id = index_by_key(predictions, "text_id")
    assert predictions_by_id.keys() == {
        key for key, row in examples_by_id.items() if row["split"] == "test"
    }
    y_true = np.array(
        [examples_by_id[key]["target"] for key in predictions_by_id], dtype=bool
    )
    probs = np.array([row["probs"] for row in predictions_by_id.values()])
    label_priors = np.mean(
        [row["target"] for row in examples_by_id.values() if row["split"] == "train"],
        axis=0,
    )

    def log_loss(y_prob):
        return -np.log(np.where(y_true, y_prob, 1 - y_prob)).mean()

    y_pred = probs >= 0.5
    assert [row["predicted_ids"] for row in predictions_by_id.values()] == [
        list(np.flatnonzero(mask)) for mask in y_pred
    ]
    assert log_loss(probs) < 0.8 * log_loss(label_priors)
    assert ((y_true & y_pred).sum(axis=1) / (y_true | y_pred).sum(axis=1)).mean() > 0.35


def assert_labels_agree(scored_comments, data_dir):
    """Assert that every comment is scored and its top emotion is usually among the saved classifier's labels."""
    actual = index_by_key(scored_comments, "comment_row")
    reference = index_by_key(
        run_sql(data_dir, scoring_sql.SCORED_COMMENTS), "comment_row"
    )
    assert actual.keys() == reference.keys()
    agreements = [
        KOREAN_NAMES[np.argmax(actual[key]["pred_probs"])] in comment["pred_labels"]
        for key, comment in reference.items()
        if comment["pred_labels"] != ["other"]
    ]
    assert np.mean(agreements) > 0.7
