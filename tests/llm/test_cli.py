"""Test the command-line interface for the corpus reports."""

import pytest

from moodtide import cli as news_cli
from moodtide.llm import cli, queries
from tests.llm.corpus import to_multiset


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "--data-dir" in capsys.readouterr().out


def test_save_option_writes_full_result(spark, tiny_dir, output, monkeypatch):
    monkeypatch.setattr(news_cli, "build_session", lambda: spark)
    cli.main(["url-verdicts", "--data-dir", tiny_dir, "--save", output])
    assert to_multiset(spark.read.parquet(output)) == to_multiset(
        queries.url_verdicts(spark, tiny_dir)
    )
