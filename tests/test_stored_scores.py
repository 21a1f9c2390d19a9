"""Tests for user-supplied classifiers, analyses of stored scores and weekly backtesting."""

import numpy as np
import pytest

from moodtide.models.saved import SavedClassifier
from moodtide.operators import anomalies as operators
from moodtide.operators.anomalies import Analysis
from moodtide.plans import anomalies, anomalies_sql, evaluation, ratios, stored_scores
from tests import odd_data
from tests.support import assert_same_rows, index_by_key, rows, run_sql, stored


@pytest.mark.parametrize(
    "job",
    [anomalies.weekly_z_scores, evaluation.emotion_confusions],
    ids=lambda job: job.__name__,
)
def test_explicit_classifier_overrides_data_folder_model(
    spark, odd_dir, make_inputs, job
):
    override_dir = make_inputs(emotion_model=odd_data.MODEL[:3] + odd_data.MODEL[6:])
    override_rows = rows(
        job(
            spark,
            odd_dir,
            classifier=SavedClassifier(f"{override_dir}/emotion_model.parquet"),
        )
    )
    assert_same_rows(override_rows, job(spark, override_dir))
    assert override_rows and override_rows != rows(job(spark, odd_dir))


def test_stored_score_analyses_match_crawl_analyses(spark, data_dir, output):
    result_df = stored_scores.stored_score_analyses(spark, data_dir, output)
    best_classifier = SavedClassifier(f"{output}/promoted/best_model")
    evaluation.best_checkpoint_promotion(spark, data_dir, f"{output}/promoted")
    columns = ("week_start", "ratio", "z_score", "is_z", "if_score", "is_if")
    series_names = ("100-disgust-0.8", "100-anger-disgust-0.7", "101-fear-0.5")
    for analysis_no, (analysis, name) in enumerate(
        zip(stored_scores.ROUTINE_ANALYSES, series_names), start=1
    ):
        expected = rows(
            anomalies.combined_emotion_anomalies(
                spark, data_dir, analysis, best_classifier
            ).select(*columns)
        )
        assert expected
        assert_same_rows(
            result_df.filter(f"analysis_no = {analysis_no}").select(*columns), expected
        )
        assert_same_rows(
            stored(spark, output, f"series/{name}").select(*columns), expected
        )


def test_stored_score_analyses_are_empty_without_best_checkpoint(spark, make_inputs):
    assert (
        stored_scores.stored_score_analyses(
            spark, make_inputs(labelled_texts=[])
        ).collect()
        == []
    )


def test_backtest_scores_each_week_without_lookahead(spark, data_dir):
    weeks = sorted(
        rows(anomalies.anomaly_backtest(spark, data_dir)),
        key=lambda week: week["week_start"],
    )
    full_series = index_by_key(
        run_sql(data_dir, anomalies_sql.WEEKLY_Z_SCORES), "week_start"
    )
    assert [week["week_start"] for week in weeks] == sorted(full_series)
    for n, week in enumerate(weeks, start=1):
        history = [full_series[row["week_start"]]["ratio"] for row in weeks[:n]]
        z_score = (
            (history[-1] - np.mean(history)) / np.std(history, ddof=1)
            if n > 1
            else None
        )
        assert (week["n_weeks"], week["z_score"], week["is_z"]) == (
            n,
            pytest.approx(z_score),
            abs(z_score or 0) > 1.96,
        )
        assert week["is_z_hindsight"] == full_series[week["week_start"]]["is_z"]
        assert week["is_if"] == (week["if_score"] > week["if_cut"])

    weekly_totals_df = ratios.compute_section_weekly_totals(
        spark, data_dir, Analysis(), SavedClassifier()
    )
    truncated_df = weekly_totals_df.filter(
        weekly_totals_df.week_start <= weeks[19]["week_start"]
    )
    without_hindsight = [dict(list(week.items())[:-1]) for week in weeks[:20]]
    assert_same_rows(
        operators.backtest(truncated_df, Analysis()).drop("is_z_hindsight"),
        without_hindsight,
    )
    scores = {
        week["week_start"]: week["if_score"]
        for week in rows(operators.flag_anomalies(truncated_df, Analysis()))
    }
    assert weeks[19]["if_score"] == scores[weeks[19]["week_start"]]
    assert weeks[19]["if_cut"] == pytest.approx(np.quantile(list(scores.values()), 0.9))
