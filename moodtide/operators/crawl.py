"""Crawled comments and their articles, the input to every crawl analysis."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count

from moodtide.operators.joins import (
    fits_broadcast,
    lookup_join,
    build_key_prefilter,
    sparse_join,
)
from moodtide.session import materialize
from moodtide.sources.inputs import Inputs
from moodtide.sources.records import (
    ARTICLE_VALUE_COLUMNS,
    clean_articles,
    clean_comments,
    with_periods,
)
from moodtide.sources.schemas import REQUIRED_COMMENT_FIELDS
from moodtide.sources.tables import Table

JOINED_TABLE = "comments_with_articles"
PERIOD_COLUMNS = ("comment_day", "comment_week", "comment_month")
JOINED_COLUMNS = (
    "comment_row",
    *REQUIRED_COMMENT_FIELDS,
    *ARTICLE_VALUE_COLUMNS,
    *PERIOD_COLUMNS,
)


@dataclass(frozen=True)
class Crawl(ABC):
    """Cleaned comments and their articles, all with valid timestamps. Each job chooses how to join them.

    Use :meth:`per_article` when only totals are needed. It aggregates before joining, so no comment
    text is shuffled and partial aggregation reduces a hot article to a few rows per task.
    Use :meth:`joined` for comment-level rows.
    """

    comments: DataFrame

    @staticmethod
    def of(articles: DataFrame, comments: DataFrame) -> "Crawl":
        """Build a crawl from typed tables with one row per article and per comment."""
        valid_articles = articles.filter(
            "article_id IS NOT NULL AND pub_datetime IS NOT NULL"
        )
        return UnjoinedCrawl(with_periods(comments), valid_articles)

    @staticmethod
    def from_raw(raw_articles: DataFrame, raw_comments: DataFrame) -> "Crawl":
        return replace(
            Crawl.of(clean_articles(raw_articles), clean_comments(raw_comments)),
            key_source=raw_comments,
        )

    @staticmethod
    def read(inputs: Inputs) -> "Crawl":
        """Read the crawl from a data folder, skipping the join if the folder has an up-to-date joined table."""
        return Crawl.stored(inputs, inputs.folder) or Crawl.from_raw(
            inputs.news_articles(), inputs.news_comments()
        )

    @staticmethod
    def store(inputs: Inputs, output_dir: str) -> "Crawl":
        """Join the input comments to their articles and write the result to a table under ``output_dir``."""
        joined = Crawl.from_raw(
            inputs.news_articles(), inputs.news_comments()
        ).comments_with_articles()
        table = Table(inputs.spark, f"{output_dir}/{JOINED_TABLE}").replace(
            joined, recipe=inputs.crawl_fingerprint()
        )
        return JoinedCrawl(table.read())

    @staticmethod
    def stored(inputs: Inputs, output_dir: str) -> "Crawl | None":
        """Load the crawl that :meth:`store` wrote under ``output_dir``, or return None if it is missing or stale."""
        table = Table(inputs.spark, f"{output_dir}/{JOINED_TABLE}")
        is_current = table.exists() and table.was_built_from(inputs.crawl_fingerprint())
        return JoinedCrawl(table.read()) if is_current else None

    @staticmethod
    def fingerprint(inputs: Inputs, output_dir: str) -> str:
        """Fingerprint the crawl and its joined table under ``output_dir``, which may have used other time formats."""
        return f"{inputs.crawl_fingerprint()} {Table(inputs.spark, f'{output_dir}/{JOINED_TABLE}').live_folders()}"

    def with_comments(self, comments: DataFrame) -> Self:
        """Return a copy of the crawl with the given filtered or enriched comments."""
        return replace(self, comments=comments)

    def comments_with_articles(self) -> DataFrame:
        return self.joined(*ARTICLE_VALUE_COLUMNS).select(*JOINED_COLUMNS)

    def narrowed(self) -> Self:
        """Drop nearly all comments without a matching article map-side, before expensive work or a shuffle."""
        return self

    def joins_in_place(self) -> bool:
        """Return whether comments can be joined to their section without being shuffled."""
        return True

    @abstractmethod
    def in_section(self, section: str | None) -> Self:
        """Filter the crawl to articles in ``section``. None keeps all sections."""

    @abstractmethod
    def joined(
        self, *article_columns: str, spread_by: Column | str = "comment_row"
    ) -> DataFrame:
        """Inner-join comments to their articles, adding ``article_columns``.

        ``spread_by`` distinguishes comments and is hashed to salt the join, spreading a hot article across tasks.
        """

    @abstractmethod
    def per_article(
        self, *keys: Column | str, totals: Sequence[Column] = ()
    ) -> DataFrame:
        """Aggregate ``n_comments`` and ``totals`` by article and ``keys``, including the title and section."""


@dataclass(frozen=True)
class UnjoinedCrawl(Crawl):
    """A crawl with articles in a separate table.

    Hot keys are detected from ``key_source``, if given: the raw comments, whose article ids are cheaper to scan.
    """

    articles: DataFrame
    key_source: DataFrame | None = None

    def narrowed(self) -> Self:
        article_ids = self.articles.select("article_id")
        if fits_broadcast(article_ids):
            return self.with_comments(
                self.comments.join(broadcast(article_ids), "article_id", "left_semi")
            )
        return self.with_comments(
            self.comments.filter(build_key_prefilter(article_ids, "article_id"))
        )

    def joins_in_place(self) -> bool:
        return fits_broadcast(self.articles.select("article_id", "section_code"))

    def in_section(self, section: str | None) -> Self:
        return replace(self, articles=_filter_by_section(self.articles, section))

    def joined(
        self, *article_columns: str, spread_by: Column | str = "comment_row"
    ) -> DataFrame:
        articles = self.articles.select("article_id", *article_columns)
        if article_columns or fits_broadcast(articles):
            return lookup_join(
                self.comments,
                articles,
                "article_id",
                spread_by,
                key_source=self.key_source,
            )
        # Orphan comments are rare. Find them by article id alone and anti-join to avoid shuffling the rest.
        referenced_ids = (
            (self.comments if self.key_source is None else self.key_source)
            .select("article_id")
            .distinct()
        )
        unmatched_ids = materialize(
            referenced_ids.join(articles, "article_id", "left_anti")
        )
        return sparse_join(
            self.comments.filter("article_id IS NOT NULL"),
            unmatched_ids,
            "article_id",
            "left_anti",
        )

    def per_article(
        self, *keys: Column | str, totals: Sequence[Column] = ()
    ) -> DataFrame:
        aggregated = self.comments.groupBy("article_id", *keys).agg(
            count("*").alias("n_comments"), *totals
        )
        return aggregated.join(
            self.articles.select("article_id", "title", "section_code"), "article_id"
        )


@dataclass(frozen=True)
class JoinedCrawl(Crawl):
    """A denormalized crawl whose comments already include the article columns."""

    def in_section(self, section: str | None) -> Self:
        return self.with_comments(_filter_by_section(self.comments, section))

    def joined(
        self, *article_columns: str, spread_by: Column | str = "comment_row"
    ) -> DataFrame:
        return self.comments.drop(
            *set(ARTICLE_VALUE_COLUMNS).difference(article_columns)
        )

    def per_article(
        self, *keys: Column | str, totals: Sequence[Column] = ()
    ) -> DataFrame:
        grouped = self.comments.groupBy("article_id", "title", "section_code", *keys)
        return grouped.agg(count("*").alias("n_comments"), *totals)


def _filter_by_section(df: DataFrame, section: str | None) -> DataFrame:
    return df if section is None else df.filter(col("section_code") == section)
