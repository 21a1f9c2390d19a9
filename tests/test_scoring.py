"""Tests for classifier scoring and the archive backfill."""

import json
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from moodtide.models import token_model
from moodtide.models.scoring import CustomClassifier
from moodtide.models.token_model import TokenModel
from moodtide.operators.crawl import JOINED_COLUMNS, Crawl
from moodtide.plans import ingest_sql, scoring, scoring_sql
from moodtide.session import create_small_dataframe
from moodtide.sources import schemas
from moodtide.sources.inputs import Inputs
from moodtide.sources.tables import Table, publish
from tests import brute_force, odd_data
from tests.support import (
    Stopped,
    assert_same_rows,
    index_by_key,
    rows,
    run_sql,
    inject_commit_failure,
    write_inputs,
)

TOKEN_LIMIT_TEXTS = ["그 " * 63 + "역겹다", "! 그" * 64 + " 역겹다"]
TEXTS = [
    None,
    "",
    "WOW wow Wow",
    "역겹다!",
    "!역겹다",
    *TOKEN_LIMIT_TEXTS,
    *odd_data.EDGE_CASE_TEXTS,
]


@pytest.fixture
def texts(spark):
    return create_small_dataframe(spark, [(text,) for text in TEXTS * 2], "text string")


@pytest.fixture
def weights(spark):
    return create_small_dataframe(spark, odd_data.MODEL, schemas.EMOTION_MODEL)


@pytest.mark.parametrize("max_tokens", [64, None])
@pytest.mark.parametrize(
    "limit", [token_model.MAX_BROADCAST_BYTES, 100], ids=["broadcast", "join"]
)
def test_logits_equal_bias_plus_token_weights(
    texts, weights, no_broadcasts, limit, max_tokens
):
    model = TokenModel.from_table(
        weights, max_tokens=max_tokens, max_broadcast_bytes=limit
    )
    expected = [
        {
            "text": t,
            "logits": brute_force.logits(odd_data.MODEL, t, max_tokens).tolist(),
        }
        for t in TEXTS * 2
    ]
    assert_same_rows(model.with_logits(texts, "text"), expected)


def test_invalid_utf8_bytes_separate_tokens(spark, weights):
    # Synthetic text containing an invalid UTF-8 byte.
    malformed_df = spark.range(1).select(
        lit("역겹다".encode() + b"\xff" + "정말".encode()).cast("string").alias("text")
    )
    (scored,) = rows(
        TokenModel.from_table(weights)
        .with_logits(malformed_df, "text")
        .select("logits")
    )
    assert scored["logits"] == pytest.approx(
        brute_force.logits(odd_data.MODEL, "역겹다 정말")
    )


def test_combined_model_scores_classifiers_with_different_vocabularies(spark, texts):
    models = [odd_data.MODEL[:5], [], odd_data.MODEL[3:]]
    combined_model = TokenModel.side_by_side(
        [
            create_small_dataframe(spark, model, schemas.EMOTION_MODEL)
            for model in models
        ]
    )
    scored_df = token_model.explode_by_classifier(
        combined_model.with_logits(texts, "text"), "model", range(3)
    )
    expected = [
        {"text": text, "model": n, "logits": brute_force.logits(model, text).tolist()}
        for n, model in enumerate(models)
        for text in TEXTS * 2
    ]
    assert_same_rows(scored_df, expected)


def test_section_and_threshold_are_configurable(spark, odd_dir):
    scored = rows(
        scoring.comment_emotion_scoring(spark, odd_dir, section="105", threshold=0.01)
    )
    assert [
        (comment["article_id"], len(comment["pred_labels"])) for comment in scored
    ] == [("7", 8)]


def test_predict_scores_user_supplied_texts(spark, odd_dir):
    predictions = rows(
        scoring.predict(
            spark,
            [" 역겹다 화난다 ", " "],
            Inputs(spark, odd_dir).path("emotion_model"),
        )
    )
    assert len(predictions) == 8
    assert {(row["text"], *row["active_emotions"]) for row in predictions} == {
        ("역겹다 화난다", "Anger", "Disgust")
    }


def test_custom_classifier_task_retries_write_each_comment_once(
    spark, odd_dir, no_broadcasts, output
):
    def load_flaky_model():
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return lambda texts: np.repeat([[len(text) - 9.5] for text in texts], 8, axis=1)

    crawl = Crawl.read(Inputs(spark, odd_dir))
    scored = index_by_key(
        publish(
            scoring.score_section(crawl, CustomClassifier(load_flaky_model), None, 0.5),
            output,
        ),
        "comment_row",
    )
    comments = index_by_key(
        run_sql(odd_dir, ingest_sql.COMMENTS_WITH_ARTICLES), "comment_row"
    )
    assert {key: row["pred_labels"] == ["other"] for key, row in scored.items()} == {
        key: len(row["content"]) < 10 for key, row in comments.items()
    }


def test_interrupted_backfill_keeps_committed_months_and_resumes(
    spark, odd_dir, output, monkeypatch
):
    archive = Table(spark, f"{output}/scored_archive", "comment_month")
    scoring.backfill(spark, odd_dir, output, max_months=3)
    committed_folders = set(archive.live_folders())
    inject_commit_failure(monkeypatch, "scored_archive")
    with pytest.raises(Stopped):
        scoring.backfill(spark, odd_dir, output)
    assert (
        len(committed_folders) == 3 and set(archive.live_folders()) == committed_folders
    )

    summary_df = scoring.scoring_backfill(spark, odd_dir, output)
    assert_same_rows(summary_df, run_sql(odd_dir, scoring_sql.SCORING_BACKFILL))
    all_folders = set(archive.live_folders())
    n_comments = archive.read().count()
    assert committed_folders < all_folders

    assert (
        scoring.backfill(spark, odd_dir, output, redo=["2024-01"]).count() == n_comments
    )
    assert [folder[-7:] for folder in set(archive.live_folders()) - all_folders] == [
        "2024-01"
    ]


def test_backfill_rescores_only_stale_months(spark, make_inputs, output):
    late_comments = [
        comment
        for comment in odd_data.COMMENTS[1500:]
        if str(comment[3]).startswith("2023-12")
    ]
    folder = make_inputs(
        news_comments=[
            comment for comment in odd_data.COMMENTS if comment not in late_comments
        ]
    )
    archive = Table(spark, f"{output}/scored_archive", "comment_month")

    def run_backfill(**tables):
        folders_before = set(archive.live_folders())
        summary_df = scoring.scoring_backfill(
            spark, write_inputs(folder, **tables), output
        )
        assert_same_rows(summary_df, run_sql(folder, scoring_sql.SCORING_BACKFILL))
        return sorted(
            path[-7:] for path in set(archive.live_folders()) - folders_before
        )

    all_months = run_backfill()
    assert run_backfill(news_comments=odd_data.COMMENTS) == ["2023-12"]
    assert run_backfill(emotion_model=odd_data.MODEL[:5]) == all_months
    assert (
        run_backfill(
            news_comments=[
                c for c in odd_data.COMMENTS if not str(c[3]).startswith("2023-11")
            ]
        )
        == []
    )
    assert (
        scoring.backfill(spark, folder, output, threshold=0)
        .filter("size(pred_labels) < 8")
        .isEmpty()
    )


@pytest.fixture
def reads(monkeypatch):
    """Count the reads of each stored partition, keyed by table name."""
    read_counts = defaultdict(Counter)
    original_read = Table.read

    def read_and_count(table, partitions=None):
        selected_partitions = [
            name
            for name in table.partitions()
            if partitions is None or name in partitions
        ]
        read_counts[table.path.rpartition("/")[2]].update(selected_partitions)
        return original_read(table, partitions)

    monkeypatch.setattr(Table, "read", read_and_count)
    return read_counts


def test_restarted_backfill_reads_each_month_once_and_preserves_duplicates(
    spark, make_inputs, output, reads
):
    folder = make_inputs(
        news_articles=odd_data.ARTICLES * 2, news_comments=odd_data.COMMENTS * 2
    )
    summary_rows = rows(scoring.scoring_backfill(spark, folder, output))
    doubled_counts_sql = "2 * n_comments AS n_comments, 2 * n_other AS n_other, 2 * n_emotions AS n_emotions"
    expected = run_sql(
        make_inputs(),
        f"SELECT * REPLACE ({doubled_counts_sql}) FROM ({scoring_sql.SCORING_BACKFILL})",
    )
    assert_same_rows(summary_rows, expected)
    assert reads["archive_by_month"] == {
        row["comment_month"]: 1 for row in summary_rows
    }


def test_backfill_compares_rows_once_per_input_change(
    spark, make_inputs, output, reads
):
    # Synthetic comments. February's is duplicated, so only the row count distinguishes two copies from four.
    january = (
        1,
        odd_data.VIRAL_ARTICLE,
        "역겹다",
        odd_data.VALID_TIMESTAMP,
        "1",
        "2",
        "100",
    )
    february = [
        (2, odd_data.VIRAL_ARTICLE, "정말", "2024-02-01 00:00:00", "1", "2", "100")
    ] * 2
    edited = (*january[:2], "기쁘다", *january[3:])
    folder = make_inputs()
    archive = Table(spark, f"{output}/scored_archive", "comment_month")

    def run_backfill(**tables):
        """Run a backfill and return the months scored and the staged and archived partition read counts."""
        reads.clear()
        folders_before = set(archive.live_folders())
        scoring.backfill(spark, write_inputs(folder, **tables), output)
        scored_months = sorted(
            path[-7:] for path in set(archive.live_folders()) - folders_before
        )
        n_result_partitions = len(archive.partitions())
        return (
            scored_months,
            reads["archive_by_month"].total(),
            reads["scored_archive"].total() - n_result_partitions,
        )

    assert run_backfill(news_comments=[january, *february]) == (
        ["2024-01", "2024-02"],
        2,
        0,
    )
    assert run_backfill(news_comments=[edited, *february]) == (["2024-01"], 3, 2)
    assert run_backfill(news_comments=[edited, *february, (3, *[None] * 6)]) == (
        [],
        2,
        0,
    )
    assert run_backfill() == ([], 0, 0)
    assert run_backfill(news_comments=[edited, *february * 2]) == (["2024-02"], 3, 0)
    assert run_backfill(news_comments=[]) == ([], 0, 0) and archive.read().isEmpty()
    assert run_backfill(news_comments=[edited]) == (["2024-01"], 1, 0)


def test_archive_without_staged_folder_metadata_is_not_rescored(spark, odd_dir, output):
    scored_df = scoring.backfill(spark, odd_dir, output, threshold=0.5)
    settings = f"{TokenModel.from_table(Inputs(spark, odd_dir).emotion_model()).fingerprint()} 0.5"
    checksums_df = scored_df.groupBy("comment_month").agg(
        count("*"), bit_xor(xxhash64(*JOINED_COLUMNS))
    )
    fingerprints = {
        month: f"{n_rows} {checksum} {settings}"
        for month, n_rows, checksum in checksums_df.collect()
    }
    archive = Table(spark, f"{output}/scored_archive", "comment_month")
    folders_before = archive.replace(
        scored_df, recipe=json.dumps(fingerprints | {"2020-01": None})
    ).live_folders()
    scoring.backfill(spark, odd_dir, output, threshold=0.5)
    assert archive.live_folders() == folders_before
