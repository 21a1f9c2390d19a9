"""Streaming jobs match their batch equivalents across restarts and mid-batch failures."""

import datetime
import os
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from moodtide.functions.times import NEWS_SITE_FORMATS
from moodtide.plans import ingest_sql, keywords_sql, ratios_sql
from moodtide.session import get_shuffle_partitions, create_small_dataframe
from moodtide.sources.schemas import (
    COMMENT_FIELDS,
    COMMENT_FILES,
    NEWS_ARTICLES,
    NEWS_COMMENTS,
)
from moodtide.sources.tables import FOLDERS_PER_MERGE, BatchId, Table
from moodtide.streaming import jobs, jobs_sql
from moodtide.streaming.articles import (
    IncrementalJoin,
    append_new_articles,
    comments_with_articles,
)
from moodtide.streaming.connect import TriggerSettings
from tests import brute_force, odd_data
from tests.odd_data import ARTICLES, COMMENTS
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    index_by_key,
    rows,
    run_sql,
    inject_commit_failure,
    stored,
)


class LandingZone:
    def __init__(self, folder, schema):
        folder.mkdir()
        self.path, self.schema = str(folder), schema

    def receive(self, records):
        pq.write_table(to_arrow_table(records, self.schema), f"{self.path}/.incoming")
        os.rename(f"{self.path}/.incoming", f"{self.path}/{uuid.uuid4()}.parquet")


@pytest.fixture
def articles(tmp_path):
    return LandingZone(tmp_path / "articles", NEWS_ARTICLES)


@pytest.fixture
def comments(tmp_path):
    return LandingZone(tmp_path / "comments", NEWS_COMMENTS)


@pytest.fixture
def kill(monkeypatch):
    """Return a function that runs a job and fails it mid-batch, just before or after one table's commit."""

    def run_with_commit_failure(job, table_name, after):
        inject_commit_failure(monkeypatch, table_name, after)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job()

    return run_with_commit_failure


def test_article_stream_deduplicates_across_restarts(
    spark, odd_dir, articles, output, kill
):
    def run_job():
        return jobs.stream_new_articles(spark, articles.path, output)

    articles.receive(ARTICLES[:10])
    kill(run_job, "new_articles", after=True)
    assert run_job().count() == 10
    articles.receive(ARTICLES[10:23])
    kill(run_job, "new_articles", after=False)
    articles.receive(ARTICLES[:22:-1])
    assert_same_rows(run_job(), run_sql(odd_dir, jobs_sql.FIRST_CRAWLS))


def test_join_buffers_comments_until_articles_arrive(
    spark, odd_dir, articles, comments, output, kill, no_broadcasts
):
    def run_job():
        return jobs.stream_comments_with_articles(
            spark, articles.path, comments.path, output
        )

    comments.receive(COMMENTS[:900])
    assert run_job().isEmpty()
    articles.receive(ARTICLES[:10])
    kill(run_job, "known_articles", after=True)
    comments.receive(COMMENTS[900:])
    run_job()
    articles.receive(ARTICLES[10:])
    kill(run_job, "streamed_comments", after=True)
    articles.receive(ARTICLES)
    assert_same_rows(run_job(), run_sql(odd_dir, jobs_sql.JOINED_COMMENTS))


def test_join_reads_each_input_record_once(spark, odd_dir, articles, comments, output):
    articles.receive(ARTICLES)
    comments.receive(COMMENTS)
    streams = (
        TriggerSettings().read(spark, landing.path, landing.schema)
        for landing in (articles, comments)
    )
    query = comments_with_articles(*streams, output).trigger(availableNow=True).start()
    query.awaitTermination()
    assert_same_rows(
        stored(spark, output, "streamed_comments"),
        run_sql(odd_dir, ingest_sql.COMMENTS_WITH_ARTICLES),
    )
    assert [source.numInputRows for source in query.recentProgress[0].sources] == [
        len(ARTICLES),
        len(COMMENTS),
    ]


def test_join_preserves_duplicate_comments_and_handles_empty_batches(
    spark, odd_dir, articles, comments, output
):
    def run_job(article_records, comment_records):
        articles.receive(article_records)
        comments.receive(comment_records)
        return jobs.stream_comments_with_articles(
            spark, articles.path, comments.path, output
        )

    assert run_job([], []).isEmpty()
    assert run_job([(0, *[None] * 4)], [(0, *[None] * 6)]).isEmpty()
    assert run_job([], COMMENTS * 2).isEmpty()
    assert_same_rows(
        run_job(ARTICLES * 2, []), rows(run_sql(odd_dir, jobs_sql.JOINED_COMMENTS)) * 2
    )
    known_articles = index_by_key(stored(spark, output, "known_articles"), "article_id")
    assert (
        known_articles.keys()
        == index_by_key(run_sql(odd_dir, jobs_sql.FIRST_CRAWLS), "article_id").keys()
    )
    unmatched_ids = [
        comment["article_id"]
        for comment in rows(stored(spark, output, "waiting_comments"))
    ]
    assert sorted(unmatched_ids) == sorted(
        ["blank", "unknown", f"{odd_data.VIRAL_ARTICLE} "] * 2
    )


def test_join_buffers_only_unmatched_comments_and_compacts_over_many_batches(
    spark, odd_dir, output, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    join = IncrementalJoin(spark, output, n_buckets=2)
    for batch_no in range(30):
        article_records = ARTICLES[batch_no : batch_no + 1 if batch_no < 29 else None]
        batch_dfs = create_small_dataframe(
            spark, article_records, NEWS_ARTICLES
        ), create_small_dataframe(spark, COMMENTS[batch_no::30], NEWS_COMMENTS)
        join.add(*(df.coalesce(1) for df in batch_dfs), BatchId("crawl", batch_no))
    assert_same_rows(
        join.joined.read(), run_sql(odd_dir, ingest_sql.COMMENTS_WITH_ARTICLES)
    )
    assert index_by_key(join.waiting.read(), "article_id").keys() == {
        "blank",
        "unknown",
        f"{odd_data.VIRAL_ARTICLE} ",
    }
    for table in (join.articles, join.waiting, join.joined):
        assert len(table.live_folders()) < 2 * FOLDERS_PER_MERGE


def test_batches_with_same_timestamp_emit_each_article_once(spark, output):
    table = Table(spark, output)
    schema = "article_id string, first_seen long, seen long"
    for batch_no, batch in enumerate(
        [[("a", 5, 5)], [], [("a", 5, 5), ("b", 5, 5)], [("a", 5, 6), ("c", 6, 6)]]
    ):
        append_new_articles(
            table,
            create_small_dataframe(spark, batch, schema),
            BatchId("stream", batch_no),
        )
    assert index_by_key(table.read(), "article_id").keys() == {"a", "b", "c"}


@pytest.mark.parametrize(
    ("stream", "table_name", "statement"),
    [
        pytest.param(
            jobs.stream_weekly_ratios,
            "streamed_weekly_ratios",
            ratios_sql.WEEKLY_EMOTION_RATIOS,
            id="ratios",
        ),
        pytest.param(
            jobs.stream_daily_keywords,
            "counts",
            keywords_sql.DAILY_KEYWORDS,
            id="keywords",
        ),
    ],
)
def test_late_comments_are_counted_exactly_once(
    spark, odd_dir, comments, output, kill, stream, table_name, statement
):
    def run_job():
        return stream(spark, odd_dir, comments.path, output)

    comments.receive(COMMENTS[:900])
    kill(run_job, table_name, after=False)
    run_job()
    comments.receive(COMMENTS[900:-40])
    kill(run_job, table_name, after=True)
    comments.receive(COMMENTS[-40:])
    assert_same_rows(run_job(), run_sql(odd_dir, statement))


def test_stream_processes_backlog_in_micro_batches_and_resumes_in_follow_mode(
    spark, articles, output
):
    for batch in (ARTICLES[:5], ARTICLES[5:10]):
        articles.receive(batch)
    assert (
        jobs.stream_new_articles(
            spark, articles.path, output, TriggerSettings(max_files=1, partitions=3)
        ).count()
        == 10
    )
    assert len(Table(spark, f"{output}/new_articles").live_folders()) == 2
    (state,) = (
        spark.read.format("state-metadata")
        .load(f"{output}/progress/new_articles")
        .collect()
    )
    assert (state.numPartitions, get_shuffle_partitions(spark)) == (3, 8)

    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            jobs.stream_new_articles,
            spark,
            articles.path,
            output,
            TriggerSettings(follow=True),
        )
        while not (spark.streams.active or stream_future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        articles.receive(ARTICLES[10:15])
        query.processAllAvailable()
        query.stop()
    assert stream_future.result().count() == 15


def test_alerts_are_raised_and_withdrawn_as_new_data_arrives(
    spark, odd_dir, make_inputs, comments, output, kill
):
    def run_job():
        return index_by_key(
            jobs.stream_anomaly_alerts(spark, odd_dir, comments.path, output),
            *key_columns,
        )

    key_columns = ("section_code", "emotion_id", "week_start")
    comments.receive(COMMENTS[:1500])
    initial_alerts = run_job()
    assert_same_rows(
        initial_alerts.values(),
        run_sql(make_inputs(news_comments=COMMENTS[:1500]), jobs_sql.OPEN_ALERTS),
    )
    comments.receive(COMMENTS[1500:])
    kill(run_job, "alert_changes", after=True)
    final_alerts = run_job()
    assert_same_rows(final_alerts.values(), run_sql(odd_dir, jobs_sql.OPEN_ALERTS))

    changes = index_by_key(
        stored(spark, output, "alert_changes").filter("batch_no = 1"), *key_columns
    )
    for change, alert_keys in (
        ("raised", final_alerts.keys() - initial_alerts.keys()),
        ("withdrawn", initial_alerts.keys() - final_alerts.keys()),
    ):
        assert alert_keys and alert_keys == {
            key for key, row in changes.items() if row["change"] == change
        }


@pytest.mark.parametrize("plain_files", [False, True])
def test_files_are_scored_or_quarantined_exactly_once(
    spark, odd_dir, tmp_path, output, kill, plain_files
):
    landing = LandingZone(tmp_path / "files", COMMENT_FILES)
    files = [
        (name, body) for name, body in odd_data.COMMENT_FILES if body or not plain_files
    ]

    def run_job():
        return jobs.stream_file_scoring(
            spark, odd_dir, landing.path, output, plain_files=plain_files
        )

    def write_files(batch):
        if not plain_files:
            return landing.receive(batch)
        for name, body in batch:
            (tmp_path / "files" / name).write_text(body, "utf-8", newline="")

    write_files(files[:9])
    kill(run_job, "rejected_files", after=True)
    write_files(files[9:])
    known_articles = index_by_key(
        run_sql(odd_dir, ingest_sql.CLEAN_ARTICLES), "article_id"
    )
    assert_same_rows(
        run_job(), brute_force.score_files(files, known_articles, odd_data.MODEL)
    )
    rejected_names = {
        name
        for name, body in files
        if brute_force.parse_file(name, body)[0]["status"] != "ok"
    }
    assert (
        index_by_key(stored(spark, output, "rejected_files"), "file_name").keys()
        == rejected_names
    )


def test_all_streams_use_configured_time_formats(
    spark, make_inputs, articles, comments, tmp_path, output
):
    folder = make_inputs(news_articles=odd_data.LOCAL_TIME_ARTICLES)
    files = LandingZone(tmp_path / "files", COMMENT_FILES)
    articles.receive(odd_data.LOCAL_TIME_ARTICLES)
    comments.receive(odd_data.LOCAL_TIME_COMMENTS)
    records = [comment[1:] for comment in odd_data.LOCAL_TIME_COMMENTS]
    files.receive([("a.csv", odd_data.csv_text(COMMENT_FIELDS, records))])

    def run_and_collect(column, job, *sources):
        result_df = job(
            spark,
            *sources,
            output,
            pace=TriggerSettings(partitions=2),
            time_formats=NEWS_SITE_FORMATS,
        )
        return [row[column] for row in rows(result_df)]

    monday = datetime.date(2024, 1, 1)
    sunday = datetime.date(2024, 1, 7)
    assert run_and_collect("pub_datetime", jobs.stream_new_articles, articles.path) == [
        datetime.datetime(2024, 1, 2, 15, 4)
    ]
    assert (
        run_and_collect(
            "comment_week",
            jobs.stream_comments_with_articles,
            articles.path,
            comments.path,
        )
        == [monday] * 50
    )
    assert (
        run_and_collect("comment_week", jobs.stream_file_scoring, folder, files.path)
        == [monday] * 50
    )
    assert run_and_collect(
        "total_comments", jobs.stream_weekly_ratios, folder, comments.path
    ) == [50]
    assert run_and_collect(
        "comment_day", jobs.stream_daily_keywords, folder, comments.path
    ) == [sunday]
    assert (
        run_and_collect("week_start", jobs.stream_anomaly_alerts, folder, comments.path)
        == []
    )
    assert [
        row["total_comments"] for row in rows(stored(spark, output, "alert_tallies"))
    ] == [50]
