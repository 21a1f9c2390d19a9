"""Data quality audits of the crawled rows that cleaning drops and retains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from moodtide.functions.cleaning import is_missing_marker, is_missing
from moodtide.functions.numbers import percent, total
from moodtide.functions.times import utc_time
from moodtide.operators.crawl import Crawl
from moodtide.sources.inputs import Inputs
from moodtide.sources.records import (
    clean_articles,
    filter_complete_crawls,
    has_all_fields,
    has_integer_votes,
)
from moodtide.sources.schemas import ARTICLE_FIELDS, COMMENT_FIELDS

# Possible outcomes for a raw comment, in the order of the cleaning steps.
OUTCOMES = (
    "missing_field",
    "bad_count",
    "no_article",
    "bad_comment_date",
    "bad_pub_datetime",
    "kept",
)


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each raw text column, count nulls, empty strings, missing markers and rows missing only that field."""
    inputs = Inputs(spark, data_dir)
    article_audit = _audit_columns(
        inputs.news_articles(), "news_articles", ARTICLE_FIELDS
    )
    return article_audit.union(
        _audit_columns(inputs.news_comments(), "news_comments", COMMENT_FIELDS)
    )


def _audit_columns(
    raw_df: DataFrame, table_name: str, fields: tuple[str, ...]
) -> DataFrame:
    with_missing_count = raw_df.withColumn(
        "n_missing", total(is_missing(name).cast("int") for name in fields)
    )
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(isnull(name)).alias("n_null"),
            count_if(col(name) == "").alias("n_empty"),
            count_if(is_missing_marker(name)).alias("n_marker"),
            count_if((col("n_missing") == 1) & is_missing(name)).alias("n_only_cause"),
        )
        for name in fields
    )
    audit = with_missing_count.agg(array(*column_stats).alias("findings"))
    return audit.select(lit(table_name).alias("table_name"), inline("findings"))


def comment_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw comments by outcome: kept, or the first cleaning step that drops them."""
    inputs = Inputs(spark, data_dir)
    raw_comments = inputs.news_comments()
    validation_error = (
        when(~has_all_fields(raw_comments), "missing_field")
        .when(~has_integer_votes(), "bad_count")
        .when(utc_time(col("comment_date")).isNull(), "bad_comment_date")
    )
    per_article = raw_comments.groupBy(
        "article_id", validation_error.alias("fault")
    ).count()
    outcome = (
        when(col("fault").isin("missing_field", "bad_count"), col("fault"))
        .when(isnull("article_row"), "no_article")
        .when(isnotnull("fault"), col("fault"))
        .when(isnull("pub_datetime"), "bad_pub_datetime")
        .otherwise("kept")
    )
    joined = per_article.join(
        clean_articles(inputs.news_articles()), "article_id", "left"
    )
    counts = {
        name: zeroifnull(F.sum(when(outcome == name, col("count"))))
        for name in OUTCOMES
    }
    outcome_stats = (
        struct(
            lit(name).alias("outcome"),
            n.alias("n_comments"),
            percent(n, F.sum("count")).alias("share_pct"),
        )
        for name, n in counts.items()
    )
    return joined.agg(array(*outcome_stats).alias("lines")).select(inline("lines"))


def repeated_article_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicts between duplicate crawls of an article, since all other jobs use only the earliest.

    ``loses_valid_time`` flags articles whose comments are dropped although a later crawl had a valid timestamp.
    """
    crawls = filter_complete_crawls(Inputs(spark, data_dir).news_articles()).filter(
        "article_id IS NOT NULL"
    )
    has_valid_time = utc_time(col("pub_datetime")).isNotNull()
    per_article = crawls.groupBy("article_id").agg(
        count("*").alias("n_crawls"),
        F.min("article_row").alias("kept_row"),
        count_distinct("title").alias("n_titles"),
        count_distinct("section_code").alias("n_sections"),
        (bool_or(has_valid_time) & ~min_by(has_valid_time, "article_row")).alias(
            "loses_valid_time"
        ),
    )
    return per_article.filter("n_crawls > 1")


def section_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commented articles and comments per section."""
    articles = Crawl.read(Inputs(spark, data_dir)).per_article()
    return articles.groupBy("section_code").agg(
        count("*").alias("n_articles"), F.sum("n_comments").alias("n_comments")
    )
