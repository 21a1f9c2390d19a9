"""Command-line interface for the corpus reports: ``python -m moodtide.llm JOB --data-dir FOLDER``."""

from collections.abc import Sequence

from moodtide.cli import build_job_parser, run
from moodtide.llm import queries

JOBS = (
    queries.url_verdicts,
    queries.page_main_texts,
    queries.text_languages,
    queries.jaccard_join,
    queries.embedding_near_duplicates,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.secret_scan,
    queries.token_counts,
    queries.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    run(
        build_job_parser(
            "python -m moodtide.llm",
            "Prepare a text corpus for training a language model.",
            JOBS,
        ),
        argv,
    )
