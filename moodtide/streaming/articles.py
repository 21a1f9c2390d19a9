"""Streaming deduplication of crawled articles, and their incremental join to a comment stream."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from moodtide.functions.times import STANDARD_FORMATS, utc_time
from moodtide.operators.crawl import JOINED_COLUMNS
from moodtide.operators.joins import lookup_join
from moodtide.session import materialize
from moodtide.sources import records
from moodtide.sources.records import ARTICLE_VALUE_COLUMNS
from moodtide.sources.schemas import ARTICLE_FIELDS
from moodtide.sources.tables import BatchId, Table
from moodtide.streaming.connect import build_foreach_batch_writer

N_ARTICLE_BUCKETS = 16


def new_articles(
    raw_articles: DataFrame, output: str, time_formats: Sequence[str] = STANDARD_FORMATS
) -> DataStreamWriter:
    """Build a writer that appends only the first complete crawl of each article to ``new_articles``.

    The state store holds one row per article, so batch cost does not grow with the number of earlier batches.
    Each batch updates the state of its articles; those first seen at that batch's timestamp are new.
    """
    crawls = records.filter_complete_crawls(raw_articles).filter(
        "article_id IS NOT NULL"
    )
    now = unix_micros(current_timestamp())
    updated = (
        crawls.withColumns(
            {"pub_datetime": utc_time(col("pub_datetime"), time_formats), "seen": now}
        )
        .groupBy("article_id")
        .agg(
            *records.first_crawl_aggregates(*ARTICLE_VALUE_COLUMNS),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("seen"),
        )
    )
    table = Table(raw_articles.sparkSession, f"{output}/new_articles")
    process_batch = partial(append_new_articles, table)
    return build_foreach_batch_writer(
        updated, f"{output}/progress/new_articles", process_batch
    ).outputMode("update")


def append_new_articles(table: Table, updated: DataFrame, delivery: BatchId) -> None:
    """Append the articles whose ``first_seen`` timestamp equals their latest ``seen`` timestamp."""
    # Spark commits state only if the batch is evaluated, so materialize it even if its rows are already stored.
    new_articles = materialize(updated.filter("first_seen = seen"))
    batch_time = str(new_articles.agg(F.max("seen")).first()[0] or table.recipe())
    if table.was_built_from(batch_time):
        # The previous batch had the same timestamp, so its articles also look new and must be excluded.
        new_articles = new_articles.join(table.read(), "article_id", "left_anti")
    table.append(new_articles.drop("first_seen", "seen"), delivery, batch_time)


def comments_with_articles(
    raw_articles: DataFrame,
    raw_comments: DataFrame,
    output: str,
    n_buckets: int = N_ARTICLE_BUCKETS,
    time_formats: Sequence[str] = STANDARD_FORMATS,
) -> DataStreamWriter:
    """Build a writer that appends each comment to ``streamed_comments`` once it and its article have arrived."""
    join = IncrementalJoin(raw_articles.sparkSession, output, n_buckets, time_formats)
    combined = join.combined(raw_articles, raw_comments)
    return build_foreach_batch_writer(
        combined, f"{output}/progress/comments_with_articles", join.add_batch
    )


class AffectedBuckets(NamedTuple):
    """The buckets that contain a batch's articles and those that contain its comments."""

    articles: set[int]
    comments: set[int]


class IncrementalJoin:
    """Incremental join of comments to articles, backed by three tables that are updated on each batch.

    Spark's stream-stream join would keep every comment in state indefinitely, with a viral article's comments
    skewed into one partition. Articles are immutable once in ``known_articles``, so only unmatched comments
    are buffered, in ``waiting_comments``. Both tables are hash-partitioned by article id into ``n_buckets``.
    A batch reads only the affected buckets, so a large archive should use thousands.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        n_buckets: int = N_ARTICLE_BUCKETS,
        time_formats: Sequence[str] = STANDARD_FORMATS,
    ):
        self.articles = Table(spark, f"{output}/known_articles", "bucket")
        self.waiting = Table(spark, f"{output}/waiting_comments", "bucket")
        self.joined = Table(spark, f"{output}/streamed_comments")
        self.n_buckets = n_buckets
        self.time_formats = time_formats

    def combined(self, raw_articles: DataFrame, raw_comments: DataFrame) -> DataFrame:
        """Union complete crawls, as an ``article`` struct, with cleaned comments. Accepts batch or streaming input."""
        crawls = records.filter_complete_crawls(raw_articles).filter(
            "article_id IS NOT NULL"
        )
        articles = crawls.select(
            "article_id", struct("article_row", *ARTICLE_FIELDS).alias("article")
        )
        comments = records.with_periods(
            records.clean_comments(raw_comments, self.time_formats)
        )
        return articles.unionByName(comments, allowMissingColumns=True).select(
            "article", *comments.columns
        )

    def add_batch(self, batch_df: DataFrame, delivery: BatchId) -> None:
        """Process a :meth:`combined` micro-batch. It is evaluated once, as each action rescans both sources."""
        if not self.waiting.has_applied(delivery):
            raw_articles, comments, affected = self._filed(batch_df)
            self.add(raw_articles, comments, delivery, affected)

    def add(
        self,
        raw_articles: DataFrame,
        comments: DataFrame,
        delivery: BatchId,
        affected: AffectedBuckets | None = None,
    ) -> None:
        """Apply one numbered batch. Buffered comments are committed last, so every step is safe to retry.

        ``comments`` are raw records, unless the batch is already bucketed and its ``affected`` buckets are given.
        """
        settings = f"{self.n_buckets} buckets"
        self.articles.require(settings)
        if self.waiting.has_applied(delivery):
            return
        if affected is None:
            raw_articles, comments, affected = self._filed(
                self.combined(raw_articles, comments)
            )
        articles = records.clean_articles(raw_articles, self.time_formats)
        bucketed = materialize(articles.withColumn("bucket", self._bucket()))
        new_articles = bucketed.select(
            "article_id",
            *ARTICLE_VALUE_COLUMNS,
            lit(delivery.number).alias("batch_no"),
            "bucket",
        )
        if self.articles.exists():
            new_articles = new_articles.join(
                self.articles.read(affected.articles), "article_id", "left_anti"
            )
        self.articles.append(
            new_articles.hint("rebalance", "bucket"), delivery, settings
        )

        matched_buckets = self._served_buckets(affected.articles, delivery)
        if matched_buckets:
            comments = comments.unionByName(self.waiting.read(matched_buckets))
        known_articles = self.articles.read(affected.comments | matched_buckets).drop(
            "bucket"
        )
        joined = materialize(
            lookup_join(comments, known_articles, "article_id", "comment_row", "left")
        )
        # Comments whose article has no valid publication time are dropped from both tables.
        self.joined.append(
            joined.filter("pub_datetime IS NOT NULL").select(*JOINED_COLUMNS), delivery
        )
        unmatched = joined.filter("batch_no IS NULL").select(*comments.columns)
        self.waiting.replace_partitions(
            unmatched.hint("rebalance", "bucket"), matched_buckets, delivery
        )

    def _bucket(self) -> Column:
        return pmod(F.hash("article_id"), lit(self.n_buckets))

    def _filed(
        self, combined: DataFrame
    ) -> tuple[DataFrame, DataFrame, AffectedBuckets]:
        """Return the crawls, the bucketed comments and the affected buckets, scanning the input once."""
        observation = Observation()
        is_comment = col("article").isNull()
        observed = combined.withColumn("bucket", self._bucket()).observe(
            observation,
            collect_set(when(~is_comment, col("bucket"))).alias("articles"),
            collect_set(when(is_comment, col("bucket"))).alias("comments"),
        )
        bucketed = materialize(observed)
        affected = AffectedBuckets(
            set(observation.get["articles"]), set(observation.get["comments"])
        )
        crawls = bucketed.select("article.*")
        if not affected.articles:
            # Avoid scanning the comment rows when the batch has no articles.
            crawls = crawls.limit(0)
        return crawls, bucketed.filter(is_comment).drop("article"), affected

    def _served_buckets(self, article_buckets: set[int], delivery: BatchId) -> set[int]:
        """Return the buckets with buffered comments that match an article from this batch."""
        if not self.waiting.exists():
            return set()
        new_articles = self.articles.read(article_buckets).filter(
            col("batch_no") == delivery.number
        )
        pending_ids = self.waiting.read(article_buckets).select("article_id").distinct()
        return _collect_buckets(
            new_articles.join(pending_ids, "article_id", "left_semi")
        )


def _collect_buckets(df: DataFrame) -> set[int]:
    return {bucket for (bucket,) in df.select("bucket").distinct().collect()}
