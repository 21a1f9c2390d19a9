"""Tests for weekly emotion ratios and the z-score and isolation forest anomaly detectors."""

import datetime
import math

import numpy as np
import pytest

from moodtide.operators import forest, ratios
from moodtide.operators.anomalies import Analysis
from moodtide.operators.zscore import critical_value, with_z_scores
from moodtide.plans import anomalies, anomalies_sql, ratios_sql
from moodtide.session import create_small_dataframe
from tests import brute_force, odd_data
from tests.support import assert_same_rows, index_by_key, rows, run_sql

SERIES = {
    "spike": [10.0] * 9 + [50.0],
    "dip": [50.0] * 9 + [10.0],
    "short": [10.0] * 4 + [50.0],
    "flat": [0.1] * 7,
    "pair": [1.0, 2.0],
    "lone": [3.0],
}


@pytest.fixture
def series(spark):
    records = [
        (name, week, value)
        for name, values in SERIES.items()
        for week, value in enumerate(values)
    ]
    return create_small_dataframe(spark, records, "name string, week int, ratio double")


def assert_forest_matches_reference(scored_rows, feature_columns):
    """Assert that scores are close to the reference isolation forest and flags mark those above the 90th percentile."""
    scores = np.array([row["if_score"] for row in scored_rows])
    points = [np.hstack([row[name] for name in feature_columns]) for row in scored_rows]
    assert scores == pytest.approx(
        brute_force.isolation_forest_scores(points), abs=0.06
    )
    assert [row["is_if"] for row in scored_rows] == list(
        scores > np.percentile(scores, 90)
    )


def test_comment_weight_is_split_across_its_emotions(spark):
    comments = [
        ("100", datetime.date(2024, 1, 1), [float(i in ids) for i in range(8)])
        for ids in ({7}, {0, 7}, set(), {2})
    ]
    scored_df = create_small_dataframe(
        spark,
        comments,
        "section_code string, comment_week date, pred_probs array<double>",
    )
    (week,) = rows(
        ratios.aggregate_comments_by_week(scored_df, 0.8).select(
            "*", *ratios.ratio_columns()
        )
    )
    assert (week["n_comments"], week["total_comments"], week["disgust_comments"]) == (
        4,
        3,
        2,
    )
    assert (week["disgust"], week["anger"], week["joy"], week["fear"]) == pytest.approx(
        (50, 100 / 6, 100 / 3, 0)
    )


def test_z_scores_flag_spikes_and_dips_but_not_short_or_constant_series(series):
    weeks = index_by_key(with_z_scores(series, ["name"]), "name", "week")
    assert critical_value() == pytest.approx(1.9599639845400536, abs=1e-15)
    assert weeks["spike", 9]["z_score"] == pytest.approx(36 / math.sqrt(160))
    assert {key for key, week in weeks.items() if week["is_z"] is not False} == {
        ("spike", 9),
        ("dip", 9),
    }
    assert {name for (name, _), week in weeks.items() if week["z_score"] is None} == {
        "flat",
        "lone",
    }


def test_forest_flags_outlier_week_per_series(series):
    weeks = index_by_key(
        forest.score_series(series, ["name"], ["ratio"]), "name", "week"
    )
    assert {key for key, week in weeks.items() if week["is_if"]} == {
        ("spike", 9),
        ("dip", 9),
        ("short", 4),
    }
    assert {weeks[name, 0]["if_score"] for name in ("flat", "pair", "lone")} == {0.5}


def test_forest_scores_are_independent_of_partitioning_and_other_series(series):
    single_series_df = forest.score_series(
        series.filter("name = 'short'").coalesce(1), ["name"], ["ratio", "week"]
    )
    all_series_df = forest.score_series(
        series.repartition(4), ["name"], ["ratio", "week"]
    )
    assert index_by_key(single_series_df, "week") == index_by_key(
        all_series_df.filter("name = 'short'"), "week"
    )


def test_forest_scores_population_larger_than_sample_size(spark):
    points = np.random.default_rng(0).normal(size=(1500, 3)) * [1, 5, 0]
    points[:2] = [9, 40, 0]
    population_df = create_small_dataframe(
        spark, list(enumerate(points.tolist())), "id int, point array<double>"
    )
    scored = index_by_key(forest.score_population(population_df, "id", "point"), "id")
    assert_forest_matches_reference(list(scored.values()), ["point"])
    assert (
        scored[0]["if_score"]
        == scored[1]["if_score"]
        == max(row["if_score"] for row in scored.values())
    )
    assert (
        index_by_key(
            forest.score_population(population_df.repartition(3), "id", "point"), "id"
        )
        == scored
    )


@pytest.mark.parametrize("folder", ["odd_dir", "data_dir"])
def test_weekly_forest_scores(spark, request, folder):
    folder = request.getfixturevalue(folder)
    weeks = anomalies.weekly_forest_scores(spark, folder).toArrow()
    columns = ["week_start", "ratio"]
    assert_same_rows(
        weeks.select(columns),
        run_sql(folder, anomalies_sql.WEEKLY_Z_SCORES).select(columns),
    )
    assert_forest_matches_reference(rows(weeks), ["ratio"])


def test_combined_emotions_use_sum_for_z_score_and_separate_features_for_forest(
    spark, data_dir
):
    weeks = index_by_key(
        anomalies.combined_emotion_anomalies(spark, data_dir), "week_start"
    )
    expected = index_by_key(
        run_sql(data_dir, ratios_sql.WEEKLY_EMOTION_RATIOS), "week_start"
    )
    sums = np.array(
        [expected[key]["anger"] + expected[key]["disgust"] for key in weeks]
    )
    assert weeks.keys() == expected.keys()
    assert [week["ratio"] for week in weeks.values()] == pytest.approx(sums)
    assert [week["z_score"] for week in weeks.values()] == pytest.approx(
        (sums - sums.mean()) / sums.std(ddof=1)
    )
    assert all(
        week["is_anomaly"] == (week["is_z"] or week["is_if"]) for week in weeks.values()
    )
    assert_forest_matches_reference(list(weeks.values()), ["anger", "disgust"])

    swapped_df = anomalies.combined_emotion_anomalies(
        spark, data_dir, Analysis(emotions=["혐오", "분노"])
    )
    expected_swapped = {
        key: week | {"series_name": "Disgust+Anger ratio"}
        for key, week in weeks.items()
    }
    assert index_by_key(swapped_df, "week_start") == expected_swapped


def test_fits_separate_forest_per_section_and_emotion(spark, odd_dir):
    scan = anomalies.section_forest_scan(spark, odd_dir).toArrow()
    columns = ["section_code", "emotion_id", "week_start", "ratio", "is_z"]
    assert_same_rows(
        scan.select(columns),
        run_sql(odd_dir, anomalies_sql.SECTION_EMOTION_Z_SCAN).select(columns),
    )
    weeks = index_by_key(scan, *columns[:3])
    for series_key in {key[:2] for key in weeks}:
        assert_forest_matches_reference(
            [week for key, week in weeks.items() if key[:2] == series_key], ["ratio"]
        )
    detector_labels = {
        (True, True): "both",
        (True, False): "z",
        (False, True): "forest",
        (False, False): "none",
    }
    assert all(
        week["detectors"] == detector_labels[week["is_z"], week["is_if"]]
        for week in weeks.values()
    )
    assert weeks["100", 7, odd_data.DISGUST_SPIKE_WEEK]["detectors"] == "both"


def test_scores_all_articles_meeting_min_comment_count(spark, odd_dir):
    scored = index_by_key(
        anomalies.article_forest_outliers(spark, odd_dir), "article_id"
    )
    articles = index_by_key(
        run_sql(odd_dir, ratios_sql.ARTICLE_EMOTION_RATIOS), "article_id"
    )
    assert scored.keys() == {
        key for key, article in articles.items() if article["total_comments"] >= 50
    }
    assert all(
        row["ratios"] == pytest.approx(list(articles[key].values())[-8:])
        for key, row in scored.items()
    )
    assert_forest_matches_reference(list(scored.values()), ["ratios"])


@pytest.mark.parametrize(
    "settings", [{"emotions": ["Boredom"]}, {"threshold": 80}, {"alpha": 0}]
)
def test_invalid_settings_fail_fast(settings):
    with pytest.raises(ValueError):
        Analysis(**settings)
