"""End-to-end tests for the anomaly reports."""

import numpy as np
import pytest
from moodtide.plans import (
    anomalies_sql,
    ratios_sql,
    reports,
    reports_sql,
    scoring_sql,
    training,
)
from moodtide.sources import schemas
from moodtide.sources.inputs import Inputs
from moodtide.sources.tables import Table
from tests import odd_data
from tests.support import (
    assert_same_rows,
    index_by_key,
    rows,
    run_sql,
    stored,
    write_inputs,
)


def test_report_from_csv_matches_reference_results(spark, odd_dir, tmp_path, output):
    for name, fields, records in (
        ("articles.csv", schemas.ARTICLE_FIELDS, odd_data.ARTICLES),
        ("comments.csv", schemas.COMMENT_FIELDS, odd_data.COMMENTS),
    ):
        (tmp_path / name).write_text(
            odd_data.csv_text(fields, [r[1:] for r in records]), "utf-8", newline=""
        )
    model_path = Inputs(spark, odd_dir).path("emotion_model")
    report = rows(
        reports.report_from_csv(
            spark,
            f"{tmp_path}/articles.csv",
            f"{tmp_path}/comments.csv",
            output,
            model_path,
        )
    )

    scored_df = stored(spark, output, "scored_comments")
    series_df = stored(spark, output, "weekly_series")
    z_scores = run_sql(odd_dir, anomalies_sql.WEEKLY_Z_SCORES)
    assert scored_df.count() == len(
        run_sql(odd_dir, scoring_sql.COMMENT_EMOTION_SCORING)
    )
    assert_same_rows(series_df.select(*z_scores.column_names), z_scores)
    assert_same_rows(report, series_df.filter("is_z OR is_if").select(*report[0]))
    assert rows(stored(spark, output, "anomaly_summary")) == rows(
        reports.anomaly_summary(spark, odd_dir)
    )


def test_summary_lists_flagged_weeks_in_order_with_check_marks_and_keywords(
    spark, data_dir
):
    summary = index_by_key(reports.anomaly_summary(spark, data_dir), "week_start")
    series = index_by_key(
        run_sql(data_dir, anomalies_sql.WEEKLY_Z_SCORES), "week_start"
    )
    keyword_lines = index_by_key(
        run_sql(data_dir, reports_sql.WEEKLY_KEYWORD_LINES), "week_start"
    )
    assert list(summary) == sorted(summary)
    assert {key for key in summary if summary[key]["z_mark"] == "✔"} == {
        key for key in series if series[key]["is_z"]
    }
    assert sum(week["if_mark"] == "✔" for week in summary.values()) == pytest.approx(
        len(series) / 10, abs=0.99
    )
    for key, week in summary.items():
        assert (week["ratio_text"], week["top_keywords"]) == (
            f"{series[key]['ratio']:.1f}%",
            keyword_lines[key]["line"],
        )


def test_report_keeps_flagged_week_without_keywords(spark, make_inputs):
    folder = make_inputs(
        news_articles=[
            (*article[:2], "No Hangul", *article[3:]) for article in odd_data.ARTICLES
        ]
    )
    (week,) = rows(reports.z_anomaly_report(spark, folder))
    assert (week["week_start"], week["top_keywords"]) == (
        odd_data.DISGUST_SPIKE_WEEK,
        "",
    )


def test_trained_model_ratios_correlate_with_reference_and_rerun_skips_training(
    spark, large_dir, output, monkeypatch
):
    weeks = index_by_key(
        reports.train_then_report(spark, large_dir, output), "week_start"
    )
    reference = index_by_key(
        run_sql(large_dir, ratios_sql.WEEKLY_EMOTION_RATIOS), "week_start"
    )
    ratio_pairs = [
        (week["ratio"], reference[key]["disgust"])
        for key, week in weeks.items()
        if key in reference
    ]
    assert (
        len(ratio_pairs) > 0.9 * len(reference)
        and np.corrcoef(ratio_pairs, rowvar=False)[0, 1] > 0.8
    )
    assert all(
        50 <= week["total_comments"] <= week["n_comments"] for week in weeks.values()
    )
    flagged_weeks = [
        key for key, week in weeks.items() if week["is_z"] or week["is_if"]
    ]
    assert (
        list(index_by_key(stored(spark, output, "anomaly_summary"), "week_start"))
        == flagged_weeks
    )

    monkeypatch.setattr(training, "train", lambda *_: pytest.fail("trained twice"))
    assert (
        index_by_key(reports.train_then_report(spark, large_dir, output), "week_start")
        == weeks
    )
