"""Incremental tables match the batch results, even when input batches are split, replayed or interrupted."""

import datetime

import pyarrow.parquet as pq
import pytest

from moodtide.functions.times import NEWS_SITE_FORMATS
from moodtide.operators.crawl import Crawl
from moodtide.plans import incremental, incremental_sql, reports
from moodtide.sources import schemas
from moodtide.sources.inputs import Inputs
from moodtide.sources.tables import BatchId, Table
from tests import odd_data
from tests.support import (
    Stopped,
    to_arrow_table,
    assert_same_rows,
    rows,
    run_sql,
    inject_commit_failure,
    stored,
)


def write_batches(folder, schema, *batches):
    paths = [f"{folder}/delivery-{n}.parquet" for n in range(len(batches))]
    for path, records in zip(paths, batches):
        pq.write_table(to_arrow_table(records, schema), path)
    return paths


def test_merge_keeps_earliest_crawl_regardless_of_batch_order(
    spark, odd_dir, tmp_path, output, monkeypatch
):
    crawls = odd_data.ARTICLES
    odd_path, even_path, empty_path = write_batches(
        tmp_path, schemas.NEWS_ARTICLES, crawls[1::2], crawls[::2], []
    )
    incremental.merge_articles(spark, empty_path, output)
    rows_before = rows(incremental.merge_articles(spark, odd_path, output))
    inject_commit_failure(monkeypatch, "merged_articles")
    with pytest.raises(Stopped):
        incremental.merge_articles(spark, even_path, output)
    assert_same_rows(
        stored(spark, output, "merged_articles").drop("month"), rows_before
    )

    incremental.merge_articles(spark, even_path, output)
    assert_same_rows(
        incremental.merge_articles(spark, odd_path, output),
        run_sql(odd_dir, incremental_sql.MERGED_ARTICLES),
    )


def test_merge_rewrites_only_affected_month_partitions(spark, tmp_path, output):
    initial_crawls = [
        (month, odd_data.url(month), "제목", f"2024-0{month}-01 00:00:00", "100")
        for month in (1, 2, 3)
    ]
    earlier_crawl = (0, odd_data.url(2), "첫 제목", "2024-01-31 00:00:00", "100")
    batch_paths = write_batches(
        tmp_path, schemas.NEWS_ARTICLES, initial_crawls, [earlier_crawl]
    )
    table = Table(spark, f"{output}/merged_articles")
    incremental.merge_articles(spark, batch_paths[0], output)
    folders_before = set(table.live_folders())
    merged = rows(incremental.merge_articles(spark, batch_paths[1], output))
    assert sorted((row["article_row"], row["n_crawls"]) for row in merged) == [
        (0, 2),
        (1, 1),
        (3, 1),
    ]
    assert [
        folder.rsplit("/", 1)[1]
        for folder in set(table.live_folders()) - folders_before
    ] == ["month=2024-02"]


def test_upsert_accumulates_low_volume_weeks_and_is_idempotent(
    spark, odd_dir, tmp_path, output, no_broadcasts
):
    late_comments = [
        comment
        for comment in odd_data.COMMENTS[300:]
        if str(comment[3]).startswith("2023-12-0")
    ]
    other_comments = [
        comment for comment in odd_data.COMMENTS[300:] if comment not in late_comments
    ]
    first_path, second_path, third_path = write_batches(
        tmp_path,
        schemas.NEWS_COMMENTS,
        odd_data.COMMENTS[:300],
        other_comments,
        late_comments,
    )
    assert not rows(
        incremental.upsert_weekly_ratios(spark, odd_dir, first_path, output)
    )
    incremental.upsert_weekly_ratios(spark, odd_dir, second_path, output)

    table = Table(spark, f"{output}/upserted_weekly_ratios")
    folders_before = set(table.live_folders())
    incremental.upsert_weekly_ratios(spark, odd_dir, third_path, output)
    result_df = incremental.upsert_weekly_ratios(spark, odd_dir, second_path, output)
    assert_same_rows(result_df, run_sql(odd_dir, incremental_sql.SECTION_WEEK_RATIOS))
    assert [
        folder.rsplit("/", 1)[1]
        for folder in set(table.live_folders()) - folders_before
    ] == ["year=2023"]


def test_upsert_ignores_unrelated_job_output_and_rejects_different_model(
    spark, odd_dir, make_inputs, output
):
    batch_path = f"{odd_dir}/news_comments.parquet"
    rows_before = rows(
        incremental.upsert_weekly_ratios(spark, odd_dir, batch_path, output)
    )
    reports.z_anomaly_report(spark, odd_dir, output)
    assert_same_rows(
        incremental.upsert_weekly_ratios(spark, odd_dir, batch_path, output),
        rows_before,
    )
    with pytest.raises(ValueError, match="was built with"):
        incremental.upsert_weekly_ratios(
            spark, make_inputs(emotion_model=odd_data.MODEL[:9]), batch_path, output
        )


def test_non_default_time_format_is_rejected_unless_configured(
    spark, make_inputs, output
):
    folder = make_inputs(
        news_articles=odd_data.LOCAL_TIME_ARTICLES,
        news_comments=odd_data.LOCAL_TIME_COMMENTS,
    )
    args = (spark, folder, f"{folder}/news_comments.parquet", output)
    with pytest.raises(ValueError, match="fits the time formats"):
        incremental.upsert_weekly_ratios(*args)
    weekly_df = incremental.upsert_weekly_ratios(*args, time_formats=NEWS_SITE_FORMATS)
    assert {(row["week_start"], row["total_comments"]) for row in rows(weekly_df)} == {
        (datetime.date(2024, 1, 1), 50)
    }

    merged_df = incremental.merge_articles(
        spark, f"{folder}/news_articles.parquet", output, NEWS_SITE_FORMATS
    )
    assert [row["pub_datetime"] for row in rows(merged_df)] == [
        datetime.datetime(2024, 1, 2, 15, 4)
    ]


def test_late_comments_rewrite_only_affected_word_count_partition(
    spark, odd_dir, output
):
    crawl = Crawl.read(Inputs(spark, odd_dir))
    store = incremental.DailyKeywordStore(spark, output)
    store.add(crawl, BatchId("all"))
    folders_before = set(store.counts.live_folders())
    store.add(
        crawl.with_comments(crawl.comments.filter("comment_day = '2023-12-05'")),
        BatchId("late"),
    )
    rewritten = set(store.counts.live_folders()) - folders_before
    assert [folder.rsplit("/", 1)[1] for folder in rewritten] == [
        "comment_day=2023-12-05"
    ]
    with pytest.raises(ValueError, match="was built with"):
        incremental.DailyKeywordStore(spark, output, stop_words=()).add(
            crawl, BatchId("other")
        )
