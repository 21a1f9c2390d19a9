"""Tables that are updated incrementally, one batch at a time, without rereading earlier batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, year

from moodtide.emotions import COMMENT_THRESHOLD
from moodtide.functions import periods
from moodtide.functions.text import STOP_WORDS
from moodtide.functions.times import STANDARD_FORMATS, utc_time
from moodtide.models.saved import SavedClassifier
from moodtide.models.scoring import Classifier, score_crawl
from moodtide.operators import keywords, ratios
from moodtide.operators.crawl import Crawl
from moodtide.plans.ingest import count_unreadable
from moodtide.session import materialize
from moodtide.sources import schemas
from moodtide.sources.inputs import Inputs
from moodtide.sources.records import (
    ARTICLE_VALUE_COLUMNS,
    clean_articles,
    clean_comments,
    filter_complete_crawls,
    first_crawl_aggregates,
)
from moodtide.sources.tables import BatchId, Table, read_table


def stage_articles(
    inputs: Inputs, output: str, time_formats: Sequence[str] = STANDARD_FORMATS
) -> DataFrame:
    """Stage the cleaned, typed articles in ``articles`` so that later batches need not clean them again."""
    table = Table(inputs.spark, f"{output}/articles")
    cache_key = (
        f"{inputs.fingerprint('news_articles')}, time formats {list(time_formats)}"
    )
    return table.stage(
        cache_key, lambda: clean_articles(inputs.news_articles(), time_formats)
    ).read()


def _upsert(
    table: Table,
    changes: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    delivery: BatchId,
    settings: str | None = None,
) -> list[str]:
    """Overwrite the affected partitions with ``merge`` applied to the union of their rows and ``changes``.

    Returns the affected partition values. These are days, months or years, so the collected list stays small.
    """
    if not table.exists():
        return table.replace(
            changes.hint("rebalance", table.partition_by), delivery, settings
        ).partitions()
    changes = materialize(changes)
    affected_partitions = [
        str(value)
        for (value,) in changes.select(table.partition_by).distinct().collect()
    ]
    merged = merge(table.read(affected_partitions).unionByName(changes))
    table.replace_partitions(
        merged.hint("rebalance", table.partition_by),
        affected_partitions,
        delivery,
        settings,
    )
    return affected_partitions


class ArticleStore:
    """Articles deduplicated to their earliest complete crawl, with a crawl count per article.

    Batches may arrive in any order. They must not overlap, but replaying a whole batch is a no-op.
    An article stays in the publication month partition it was first written to. Recrawls mostly cover
    recent articles, so a merge rewrites the latest partitions and reads only the ids from the rest.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, "month")

    def merge(
        self,
        raw_articles: DataFrame,
        delivery: BatchId,
        time_formats: Sequence[str] = STANDARD_FORMATS,
    ) -> None:
        if self.table.has_applied(delivery):
            return
        crawls = filter_complete_crawls(raw_articles).filter("article_id IS NOT NULL")
        published_at = utc_time(col("pub_datetime"), time_formats)
        articles = self._earliest(
            crawls.withColumns({"pub_datetime": published_at, "n_crawls": lit(1)})
        )
        month = coalesce(
            periods.to_year_month(periods.to_day("pub_datetime")), lit("undated")
        )
        if self.table.exists():
            articles = articles.join(
                self.table.read().select("article_id", "month"), "article_id", "left"
            )
            month = coalesce("month", month)
        _upsert(
            self.table,
            articles.withColumn("month", month),
            lambda df: self._earliest(df, "month"),
            delivery,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("month")

    @staticmethod
    def _earliest(crawls: DataFrame, *extra_keys: str) -> DataFrame:
        return crawls.groupBy("article_id", *extra_keys).agg(
            *first_crawl_aggregates(*ARTICLE_VALUE_COLUMNS),
            F.sum("n_crawls").alias("n_crawls"),
        )


class WeeklyRatioStore:
    """Emotion totals and ratios per section and week.

    Weeks below the minimum comment count are stored too, since later batches may bring them up to it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, "year")

    def add(
        self,
        crawl: Crawl,
        classifier: Classifier,
        delivery: BatchId,
        section: str | None = None,
        threshold: float = COMMENT_THRESHOLD,
    ) -> None:
        """Score the new comments in ``crawl`` and add them to the totals for the weeks they were posted in.

        Fails if earlier batches used a different classifier, section or threshold, as the totals would be inconsistent.
        """
        settings = f"classifier {classifier.fingerprint()}, section {section}, threshold {threshold}"
        self.table.require(settings)
        if self.table.has_applied(delivery):
            return
        totals = ratios.aggregate_by_article_week(
            score_crawl(crawl, classifier, section), threshold
        )
        _upsert(self.table, self._summed(totals), self._summed, delivery, settings)

    def read(self, min_comments: int = ratios.MIN_COMMENTS) -> DataFrame:
        """Return totals and a ratio column per emotion for each section and week with at least ``min_comments``."""
        return ratios.filter_by_min_comments(self.table.read(), min_comments).drop(
            "year"
        )

    def by_emotion(self, min_comments: int = ratios.MIN_COMMENTS) -> DataFrame:
        """Return the result of ``read`` in long format, with one row per section, week and emotion."""
        long_df = ratios.by_emotion(
            self.read(min_comments), "section_code", "week_start", "total_comments"
        )
        return long_df.select(
            "section_code",
            "week_start",
            "emotion_id",
            "total_comments",
            "emotion_comments",
            "ratio",
        )

    @staticmethod
    def _summed(totals: DataFrame) -> DataFrame:
        weekly_totals = ratios.roll_up(totals, "section_code", "week_start")
        return weekly_totals.select(
            "*", *ratios.ratio_columns(), year("week_start").alias("year")
        )


class DailyKeywordStore:
    """Top title words per day. Full counts are also stored so that later batches can move a word into the top k."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        k: int = keywords.DAILY_TOP_K,
        stop_words: Sequence[str] = STOP_WORDS,
    ):
        self.counts = Table(spark, f"{path}/counts", "comment_day")
        self.top_lists = Table(spark, f"{path}/top_lists", "year")
        self.k = k
        self.stop_words = stop_words

    def add(self, crawl: Crawl, delivery: BatchId) -> None:
        """Update the word counts with the new comments in ``crawl``, reading and re-ranking only the affected days.

        Fails if earlier batches used different settings. The top-k lists are small, so they are partitioned by year.
        """
        settings = f"top {self.k}, stop words {sorted(set(self.stop_words))}"
        self.counts.require(settings)
        if self.top_lists.has_applied(delivery):
            return
        article_days = crawl.per_article("comment_day")
        changes = keywords.count_title_words(
            article_days, "comment_day", stop_words=self.stop_words
        )
        days = _upsert(self.counts, changes, self._summed, delivery, settings)

        years = {int(day[:4]) for day in days}
        ranked = keywords.get_top_words(self.counts.read(days), self.k, "comment_day")
        top_words = ranked.withColumn("year", year("comment_day"))
        if self.top_lists.exists():
            top_words = top_words.unionByName(
                self.top_lists.read(years).filter(
                    ~col("comment_day").cast("string").isin(days)
                )
            )
        self.top_lists.replace_partitions(
            top_words.hint("rebalance", "year"), years, delivery
        )

    def read(self) -> DataFrame:
        return self.top_lists.read().drop("year")

    @staticmethod
    def _summed(counts: DataFrame) -> DataFrame:
        return counts.groupBy("comment_day", "word").agg(
            F.sum("word_count").alias("word_count")
        )


def merge_articles(
    spark: SparkSession,
    delivery: str,
    output: str,
    time_formats: Sequence[str] = STANDARD_FORMATS,
) -> DataFrame:
    """Merge a Parquet batch of raw article records into the ``merged_articles`` table.

    The ``delivery`` path is the batch id, so the same path is never merged twice.
    """
    store = ArticleStore(spark, f"{output}/merged_articles")
    store.merge(
        read_table(spark, delivery, schemas.NEWS_ARTICLES),
        BatchId(delivery.rstrip("/")),
        time_formats,
    )
    return store.read()


def upsert_weekly_ratios(
    spark: SparkSession,
    data_dir: str,
    delivery: str,
    output: str,
    classifier: SavedClassifier = SavedClassifier(),
    time_formats: Sequence[str] = STANDARD_FORMATS,
) -> DataFrame:
    """Score a Parquet delivery of raw comments and add it to ``upserted_weekly_ratios``, for all sections.

    The delivery's path is its name: the same path is never counted twice. One in which no time fits the
    ``time_formats`` is refused, so that it can still be counted with the right ones.
    """
    inputs = Inputs(spark, data_dir)
    store = WeeklyRatioStore(spark, f"{output}/upserted_weekly_ratios")
    comments = clean_comments(
        read_table(spark, delivery, schemas.NEWS_COMMENTS), time_formats
    )
    count_unreadable(comments.select("comment_date"), delivery, time_formats)
    crawl = Crawl.of(stage_articles(inputs, output, time_formats), comments)
    store.add(crawl, classifier.load(inputs), BatchId(delivery.rstrip("/")))
    return store.by_emotion()
