"""Tests for ingesting the crawler's CSV files and the labelled dataset."""

import itertools
import json

import pytest
from moodtide.session import create_small_dataframe
from moodtide.sources import crawl_csv, schemas
from moodtide.sources.crawl_csv import read_crawl, write_crawl
from moodtide.sources.inputs import Inputs
from tests.odd_data import VALID_TIMESTAMP, csv_text, url
from tests.support import assert_same_rows, rows, stored


@pytest.fixture(scope="module", params=["odd_dir", "data_dir"])
def exported(request, spark, tmp_path_factory):
    """Export articles and comments to CSV, and return the input folder and both CSV folders."""
    inputs = Inputs(spark, request.getfixturevalue(request.param))
    folder = tmp_path_factory.mktemp("csv")
    write_crawl(inputs.news_articles(), f"{folder}/articles", records_per_file=500)
    write_crawl(inputs.news_comments(), f"{folder}/comments", records_per_file=2000)
    return inputs.folder, f"{folder}/articles", f"{folder}/comments"


def test_csv_round_trip_preserves_special_characters(spark, output):
    characters = '가 ,"\\\n\r\t#\ufeff\x00\u2028😀'
    texts = [
        "".join(text)
        for length in range(1, 5)
        for text in itertools.product(characters, repeat=length)
    ]
    texts += ["".join(text) for text in itertools.product('a",', repeat=7)]
    source_df = create_small_dataframe(
        spark,
        zip(itertools.count(), texts, reversed(texts)),
        "n bigint, first string, last string",
    )
    write_crawl(source_df, output)
    assert_same_rows(read_crawl(spark, output, ["first", "last"], "n"), source_df)


def test_reading_large_file_warns_and_returns_same_rows(
    spark, tmp_path, configure, monkeypatch
):
    # Synthetic records with an unescaped quote or an embedded newline.
    records = [
        f'{url(n)},12" 피자,{VALID_TIMESTAMP},100\n{url(-n)},"첫줄\n둘째줄",{VALID_TIMESTAMP},100'
        for n in range(1, 200)
    ]
    (tmp_path / "articles.csv").write_text(
        "\n".join([",".join(schemas.ARTICLE_FIELDS), *records]), "utf-8"
    )

    def read_articles():
        return rows(
            read_crawl(
                spark, str(tmp_path), schemas.ARTICLE_FIELDS, "article_row"
            ).orderBy("article_row")
        )

    baseline_rows = read_articles()
    assert [row["title"] for row in baseline_rows] == ['12" 피자', "첫줄\n둘째줄"] * 199
    monkeypatch.setattr(crawl_csv, "LARGE_FILE_BYTES", 1000)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.shuffle.partitions": "200",
        }
    )
    with pytest.warns(UserWarning, match="many files"):
        assert read_articles() == baseline_rows
