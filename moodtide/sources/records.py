"""Cleaning and type casting for the crawler's raw article and comment records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, min_by, struct, when

from moodtide.functions import periods
from moodtide.functions.cleaning import extract_article_id, is_complete, is_integer
from moodtide.functions.times import STANDARD_FORMATS, format_number, utc_time
from moodtide.sources.schemas import ARTICLE_FIELDS, VOTE_FIELDS

# Article columns that are joined onto comments.
ARTICLE_VALUE_COLUMNS = ("title", "pub_datetime", "section_code")

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def has_all_fields(df: DataFrame) -> Column:
    """Return a predicate for rows with no missing value in any string column, including optional ones."""
    return is_complete(name for name, dtype in df.dtypes if dtype == "string")


def has_integer_votes() -> Column:
    upvotes_valid, downvotes_valid = (is_integer(col(name)) for name in VOTE_FIELDS)
    return upvotes_valid & downvotes_valid


def filter_complete_crawls(raw_articles: DataFrame) -> DataFrame:
    """Drop article records with missing fields and add ``article_id``. Timestamps remain strings."""
    complete = raw_articles.filter(has_all_fields(raw_articles))
    return complete.select(
        "article_row",
        extract_article_id(col("url")).alias("article_id"),
        *ARTICLE_FIELDS,
    )


def first_crawl_aggregates(*columns: str) -> list[Column]:
    """Build aggregates that select each group's lowest ``article_row`` and that row's values for ``columns``."""
    first_values = [min_by(name, "article_row").alias(name) for name in columns]
    return [F.min("article_row").alias("article_row"), *first_values]


def clean_articles(
    raw_articles: DataFrame, time_formats: Sequence[str] = STANDARD_FORMATS
) -> DataFrame:
    """Deduplicate and cast articles, keeping the first complete crawl even if only a later timestamp is valid."""
    return clean_articles_with_format(raw_articles, time_formats).drop("pub_format")


def clean_articles_with_format(
    raw_articles: DataFrame, time_formats: Sequence[str]
) -> DataFrame:
    """Return cleaned articles with ``pub_format``, the number of the matching timestamp format."""
    deduped = (
        filter_complete_crawls(raw_articles)
        .groupBy("article_id")
        .agg(*first_crawl_aggregates(*ARTICLE_FIELDS))
    )
    raw_time = col("pub_datetime")
    typed = deduped.withColumns(
        {
            "pub_datetime": utc_time(raw_time, time_formats),
            "pub_format": format_number(raw_time, time_formats),
        }
    )
    return typed.select("article_row", "article_id", *ARTICLE_FIELDS, "pub_format")


def typed_comment_fields(
    time_formats: Sequence[str] = STANDARD_FORMATS,
) -> list[Column]:
    """Return typed column expressions for comments whose vote counts have already been validated."""
    return [
        col("article_id"),
        col("content"),
        utc_time(col("comment_date"), time_formats).alias("comment_date"),
        *(col(name).try_cast("bigint").alias(name) for name in VOTE_FIELDS),
    ]


def clean_comments(
    raw_comments: DataFrame, time_formats: Sequence[str] = STANDARD_FORMATS
) -> DataFrame:
    """Keep complete comments with integer vote counts and cast their fields. Invalid timestamps become null."""
    return clean_comments_with_format(raw_comments, time_formats).drop("comment_format")


def clean_comments_with_format(
    raw_comments: DataFrame, time_formats: Sequence[str]
) -> DataFrame:
    """Return cleaned comments with ``comment_format``, the number of the matching timestamp format."""
    accepted = raw_comments.filter(has_all_fields(raw_comments) & has_integer_votes())
    comment_format = format_number(col("comment_date"), time_formats).alias(
        "comment_format"
    )
    return accepted.select(
        "comment_row", *typed_comment_fields(time_formats), comment_format
    )


def validate_comments(
    raw_comments: DataFrame, time_formats: Sequence[str] = STANDARD_FORMATS
) -> DataFrame:
    """Return complete comments with a ``status``, which is 'accepted' for rows kept by :func:`clean_comments`.

    Rows with a non-integer vote count are marked 'quarantined' and retain their raw ``record``.
    """
    return raw_comments.filter(has_all_fields(raw_comments)).select(
        "comment_row",
        *typed_comment_fields(time_formats),
        when(has_integer_votes(), ACCEPTED).otherwise(QUARANTINED).alias("status"),
        when(~has_integer_votes(), struct("*")).alias("record"),
    )


def with_periods(comments: DataFrame) -> DataFrame:
    """Add day, week and month columns to typed comments, dropping rows without a valid timestamp."""
    # The generator blocks predicate pushdown, which would otherwise make Catalyst parse the timestamp twice.
    parsed = comments.withColumn("comment_date", explode(array("comment_date")))
    return (
        parsed.filter("comment_date IS NOT NULL")
        .withColumn("comment_day", periods.to_day("comment_date"))
        .withColumns(
            {
                "comment_week": periods.to_week_start("comment_day"),
                "comment_month": periods.to_year_month("comment_day"),
            }
        )
    )
