"""Tests for joining a skewed fact table to a lookup table."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from moodtide.operators.joins import (
    fits_broadcast,
    lookup_join,
    build_key_prefilter,
    sparse_join,
)
from tests.support import assert_same_rows

N_FACTS = 30_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 0, a sixth the unmatched key -1 and a few a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN -1 WHEN id % 50 != 2 THEN id % 700 END"
    return spark.range(N_FACTS).selectExpr("id", f"string({key_expr}) AS key")


@pytest.fixture
def lookup(spark):
    return spark.range(500).selectExpr("string(id) AS key", "id * id AS square")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, lookup, no_broadcasts, how):
    assert_same_rows(
        lookup_join(facts, lookup, "key", "id", how), facts.join(lookup, "key", how)
    )


def test_inaccurate_hot_key_estimate_does_not_affect_result(
    spark, facts, lookup, no_broadcasts
):
    wrong_keys_df = spark.range(N_FACTS).selectExpr("'17' AS key")
    assert_same_rows(
        lookup_join(facts, lookup, "key", "id", key_source=wrong_keys_df),
        facts.join(lookup, "key"),
    )


def test_salting_distributes_hot_key_across_partitions(
    facts, lookup, no_broadcasts, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    partition_counts_df = (
        lookup_join(facts, lookup, "key", "id", "left")
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < N_FACTS / 10


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_plain_join(facts, lookup, no_broadcasts, monkeypatch, how):
    # A bitmap this small produces many false positives.
    monkeypatch.setattr("moodtide.operators.joins.KEY_FILTER_WORDS", 8)
    assert_same_rows(
        sparse_join(facts, lookup, "key", how), facts.join(lookup, "key", how)
    )


def test_key_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = spark.range(100_000).filter(
        build_key_prefilter(spark.range(0, 100_000, 10), "id")
    )
    assert (
        filtered_df.filter("id % 10 = 0").count() == 10_000
        and filtered_df.count() < 10_200
    )


def test_only_small_tables_fit_broadcast(spark, lookup):
    assert fits_broadcast(lookup)
    assert not fits_broadcast(spark.range(10**9))
