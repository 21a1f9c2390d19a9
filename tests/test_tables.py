"""Tests for table storage and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moodtide import session
from moodtide.session import create_small_dataframe
from moodtide.sources.tables import BatchId, Table
from tests.support import Stopped, rows, inject_commit_failure


def ids(table, *partitions):
    return sorted(row["id"] for row in rows(table.read(partitions or None)))


def test_replace_can_read_from_target_table(spark, output):
    table = Table(spark, output).replace(spark.range(3))
    original_df = table.read()
    table.replace(original_df.select((col("id") + 10).alias("id")))
    assert ids(table) == [10, 11, 12]
    assert original_df.agg(F.max("id")).first()[0] == 2


def test_failed_write_preserves_existing_rows(spark, output, monkeypatch):
    table = Table(spark, output).replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter("assert_true(id < 99) IS NULL"))
    inject_commit_failure(monkeypatch, "output")
    with pytest.raises(Stopped):
        table.append(spark.range(5))
    assert ids(table) == [0, 1]
    assert ids(table.append(spark.range(7, 8))) == [0, 1, 7]


def test_append_is_idempotent_per_batch_id(spark, output):
    for n, batch_id in enumerate(
        [BatchId("b"), BatchId("a"), BatchId("b"), BatchId("a", 1), BatchId("a")]
    ):
        Table(spark, output).append(spark.range(n, n + 1), batch_id)
    assert ids(Table(spark, output)) == [0, 1, 3]


def test_partitions_are_read_and_replaced_independently(spark, output):
    table = Table(spark, output, "month")
    schema = "month string, id int"
    table.replace(
        create_small_dataframe(
            spark,
            [("2024-01", 1), ("2024-02", 2), ("2024-02", 3), ("2024-04", 9)],
            schema,
        )
    )
    table.replace_partitions(
        create_small_dataframe(spark, [("2024-02", 4), ("2024-03", 5)], schema),
        ["2024-02", "2024-04"],
    )
    assert table.partitions() == ["2024-01", "2024-02", "2024-03"]
    assert (ids(table), ids(table, "2024-02"), ids(table, "2030-01")) == (
        [1, 4, 5],
        [4],
        [],
    )
    assert table.read().dtypes == [("month", "string"), ("id", "int")]
    assert spark.read.parquet(*table.live_folders()).count() == 3


def test_replace_resets_committed_batch_ids(spark, output):
    table = (
        Table(spark, output)
        .append(spark.range(1), BatchId("a"))
        .replace(spark.range(5, 6))
    )
    assert ids(table.append(spark.range(1), BatchId("a"))) == [0, 5]


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, output):
    Table(spark, output).replace(spark.range(3)).replace(spark.range(3))
    with pytest.raises(PySparkException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(output)


@pytest.mark.parametrize("partition_by", [None, "odd"])
def test_appends_are_compacted_without_data_loss(
    spark, output, monkeypatch, partition_by
):
    monkeypatch.setattr("moodtide.sources.tables.FOLDERS_PER_MERGE", 2)
    table = Table(spark, output, partition_by)
    for n in range(9):
        table.append(spark.range(n, n + 1).selectExpr("id", "id % 2 AS odd"))
    assert ids(table) == list(range(9)) and len(table.live_folders()) == (
        3 if partition_by else 2
    )


def test_stage_is_rebuilt_only_when_cache_key_changes(spark, output):
    table = Table(spark, output)
    assert ids(table.stage("first", lambda: spark.range(1))) == [0]
    assert ids(table.stage("first", lambda: pytest.fail("built twice"))) == [0]
    assert ids(table.stage("second", lambda: spark.range(2))) == [0, 1]


def test_reading_missing_table_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        Table(spark, output).read()


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(session.CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = session.materialize(spark.range(5))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 5
    )
    assert Path(session.resolve_output_dir(spark)).parent == checkpoint_dir


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
