"""Tests for the CLI, including running all of its batch jobs on empty tables."""

import inspect
from pathlib import Path

import pytest

from moodtide import cli
from moodtide.operators.anomalies import Analysis
from moodtide.operators.forest import ForestSettings
from moodtide.plans import anomalies
from tests import odd_data
from tests.support import assert_same_rows, write_inputs

# Expected row counts for jobs that return a fixed number of rows, even on empty input.
FIXED_ROW_COUNTS = {
    "missing_value_audit": 10,
    "comment_drop_reasons": 6,
    "labelled_set_profile": 1,
    "remap_reduction": 1,
    "label_map_coverage": 10,
    "emotion_distribution": 8,
    "classifier_test_report": 12,
    "checkpoint_validation_log": 3,
    "checkpoint_emotion_reports": 36,
    "threshold_comparison": 24,
    "classifier_converged_fit": 8,
    "classifier_decay_search": 3,
    "classifier_training_resume": 4,
}


def needs_only_a_data_folder(job):
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"), **odd_data.EMPTY_TABLES)


@pytest.mark.parametrize(
    "job",
    list(filter(needs_only_a_data_folder, cli.JOBS)),
    ids=lambda job: job.__name__,
)
def test_jobs_handle_empty_tables(spark, empty_dir, job):
    assert len(job(spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(job.__name__, 0)


def test_passes_options_to_nested_settings_and_saves_result(spark, odd_dir, output):
    options = "--section 101 --emotions Joy 공포 --min-comments 20 --n-trees 10".split()
    cli.main(
        [
            "combined-emotion-anomalies",
            "--data-dir",
            odd_dir,
            *options,
            "--save",
            output,
        ]
    )
    settings = Analysis(
        "101", ["Joy", "Fear"], min_comments=20, forest=ForestSettings(n_trees=10)
    )
    assert_same_rows(
        spark.read.parquet(output),
        anomalies.combined_emotion_anomalies(spark, odd_dir, settings),
    )


def test_prints_result_without_save_option(spark, odd_dir, capsys):
    cli.main(["weekly-keywords", "--data-dir", odd_dir, "--exact", "--show", "3"])
    assert "only showing top 3 rows" in capsys.readouterr().out


def test_unknown_emotion_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["z-anomaly-report", "--data-dir", "nowhere", "--emotions", "Boredom"])
    assert "choose one or more emotions" in capsys.readouterr().err


def test_every_job_has_help_text_and_docs_entry(capsys):
    parser = cli.build_parser()
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    for job in cli.JOBS:
        command = job.__name__.replace("_", "-")
        with pytest.raises(SystemExit):
            parser.parse_args([command, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out
        assert f"`{command}`" in jobs_doc
