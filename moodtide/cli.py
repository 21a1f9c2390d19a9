"""Command-line interface: ``moodtide JOB --option value``. Options are derived from each job's signature."""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from moodtide.plans import (
    anomalies,
    audits,
    encoders,
    estimates,
    evaluation,
    incremental,
    ingest,
    keywords,
    labelled_set,
    ratios,
    reports,
    scoring,
    stored_scores,
    training,
    vocabulary,
)
from moodtide.session import build_session
from moodtide.streaming import jobs

JOBS: tuple[Callable[..., DataFrame], ...] = (
    reports.report_from_csv,
    reports.anomaly_summary,
    reports.z_anomaly_report,
    reports.train_then_report,
    stored_scores.analyse_scores,
    stored_scores.stored_score_analyses,
    ingest.import_crawl,
    ingest.import_labelled_set,
    ingest.import_model,
    ingest.ingest_articles,
    ingest.ingest_comments,
    ingest.comments_with_articles,
    ingest.load_crawl,
    ingest.mixed_time_crawl_load,
    ingest.comment_files_validation,
    ingest.comment_files_load,
    ingest.load_comment_folder,
    audits.missing_value_audit,
    audits.comment_drop_reasons,
    audits.repeated_article_ids,
    audits.section_counts,
    keywords.title_words,
    keywords.daily_keywords,
    keywords.daily_keyword_lines,
    keywords.weekly_keywords,
    keywords.section_weekly_keywords,
    keywords.own_stop_word_keywords,
    vocabulary.word_frequency,
    vocabulary.monthly_comment_trend,
    vocabulary.monthly_word_trends,
    vocabulary.morpheme_monthly_trends,
    vocabulary.word_stems,
    scoring.comment_emotion_scoring,
    scoring.text_emotion_prediction,
    scoring.predict,
    scoring.scoring_backfill,
    scoring.backfill,
    scoring.checkpoint_rescoring_shift,
    scoring.whole_text_rescoring_shift,
    scoring.predicted_emotion_distribution,
    scoring.monthly_token_coverage,
    ratios.weekly_emotion_counts,
    ratios.weekly_emotion_ratios,
    ratios.article_emotion_ratios,
    ratios.keyword_emotion_ratios,
    anomalies.weekly_z_scores,
    anomalies.weekly_forest_scores,
    anomalies.combined_emotion_anomalies,
    anomalies.anomaly_backtest,
    anomalies.section_emotion_z_scan,
    anomalies.section_forest_scan,
    anomalies.article_forest_outliers,
    anomalies.anomaly_week_articles,
    anomalies.anomaly_week_surging_words,
    anomalies.viral_article_sensitivity,
    anomalies.threshold_anomaly_sensitivity,
    labelled_set.labelled_set_profile,
    labelled_set.labelled_set_remap,
    labelled_set.training_example_encoding,
    labelled_set.label_frequency,
    labelled_set.label_map_coverage,
    labelled_set.label_names_decoding,
    labelled_set.text_length_histogram,
    labelled_set.labels_per_text_distribution,
    labelled_set.label_count_histograms,
    labelled_set.remap_reduction,
    labelled_set.emotion_distribution,
    labelled_set.top_emotion_combinations,
    evaluation.classifier_test_report,
    evaluation.emotion_confusions,
    evaluation.checkpoint_validation_log,
    evaluation.checkpoint_emotion_reports,
    evaluation.threshold_comparison,
    evaluation.best_emotion_thresholds,
    evaluation.best_checkpoint_promotion,
    training.classifier_training,
    training.classifier_converged_fit,
    training.classifier_decay_search,
    training.classifier_training_resume,
    training.trained_comment_scoring,
    encoders.encoder_head_training,
    encoders.encoder_comment_scoring,
    estimates.approx_commented_articles,
    estimates.approx_length_quantiles,
    estimates.approx_frequent_words,
    estimates.sampled_weekly_ratios,
    incremental.merge_articles,
    incremental.upsert_weekly_ratios,
    jobs.stream_new_articles,
    jobs.stream_comments_with_articles,
    jobs.stream_file_scoring,
    jobs.stream_weekly_ratios,
    jobs.stream_daily_keywords,
    jobs.stream_anomaly_alerts,
)

# Help text for shared options. Job-specific options are documented in each job's docstring.
OPTION_HELP = {
    "data_dir": "folder with the input tables",
    "output": "folder for the tables that the job stores",
    "model": "table of saved weights",
    "encoder": "folder with model.onnx and tokenizer.json",
    "stop_words": "words that are not counted; they replace the built-in list",
    "time_formats": "formats in which times are written, such as 'yyyy.MM.dd. a h:mm'",
    "section": "code of the news section",
    "emotions": "English or Korean names; their ratios are added up",
    "threshold": "probability from which a text has an emotion",
    "min_comments": "comments with an emotion that a ratio needs",
    "alpha": "two-sided significance level of the Z-score",
    "contamination": "share of the rows that the forest flags",
    "k": "length of each top list",
    "follow": "keep running instead of stopping when caught up",
    "max_files": "most landed files to take in one batch",
    "partitions": "partitions of the stream's shuffles and state, instead of one per core",
}


def main(argv: Sequence[str] | None = None) -> None:
    run(build_parser(), argv)


def run(parser: argparse.ArgumentParser, argv: Sequence[str] | None = None) -> None:
    """Parse the arguments with ``parser``, run the selected job, and show or save its result."""
    options = parser.parse_args(argv)
    try:
        job_kwargs = _build_arguments(options.job, options)
    except ValueError as error:
        parser.error(str(error))
    result_df = options.job(build_session(), **job_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=100)


def build_parser() -> argparse.ArgumentParser:
    return build_job_parser(
        "moodtide", "Emotion trends and anomalies in news comments.", JOBS
    )


def build_job_parser(
    program: str, description: str, job_funcs: Sequence[Callable[..., DataFrame]]
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand for each job in ``job_funcs``."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in job_funcs:
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=docstring
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=20,
            help="rows to print without --save",
        )
    return parser


def _get_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(target).parameters.items()
        if name != "spark"
    ]


def _add_options(
    parser: argparse.ArgumentParser, target: Callable, defaults: object = None
) -> None:
    """Add an option for each parameter of ``target``, expanding dataclass parameters into their fields."""
    for parameter in _get_parameters(target):
        flag = "--" + parameter.name.replace("_", "-")
        kind = parameter.annotation
        default = getattr(defaults, parameter.name, parameter.default)
        help_text = OPTION_HELP.get(parameter.name, "")
        if dataclasses.is_dataclass(kind):
            _add_options(parser, kind, default)
        elif default is parameter.empty:
            parser.add_argument(
                flag, required=True, help=help_text, **_get_argparse_kwargs(kind)
            )
        elif (
            parser.get_default(parameter.name) is None
        ):  # A job and its config dataclass may share a seed option.
            parser.add_argument(
                flag,
                default=default,
                help=f"{help_text} (default: {default})",
                **_get_argparse_kwargs(kind),
            )


def _get_argparse_kwargs(kind: type) -> dict:
    if kind is bool:
        return {"action": "store_true"}
    element_type = (*typing.get_args(kind), kind)[0]
    return {
        "type": element_type,
        "nargs": "*" if typing.get_origin(kind) is Sequence else None,
    }


def _build_arguments(target: Callable, options: argparse.Namespace) -> dict:
    kwargs = {}
    for parameter in _get_parameters(target):
        name, kind = parameter.name, parameter.annotation
        kwargs[name] = (
            kind(**_build_arguments(kind, options))
            if dataclasses.is_dataclass(kind)
            else getattr(options, name)
        )
    return kwargs
