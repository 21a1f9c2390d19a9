"""Approximate aggregations with known error, for datasets where exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
)

from moodtide.functions.numbers import uniform
from moodtide.models.saved import SavedClassifier
from moodtide.models.scoring import score_crawl
from moodtide.operators import keywords, ratios
from moodtide.operators.anomalies import Analysis
from moodtide.operators.crawl import Crawl
from moodtide.operators.distributions import ALL
from moodtide.sources.inputs import Inputs

# 2^14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

PERCENTILES = (25, 50, 75, 95, 99)
QUANTILE_ACCURACY = 10_000

FREQUENT_WORD_MIN_SHARE = 0.001


def approx_commented_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of commented articles per section and month, and across 'all' months.

    Each month has a HyperLogLog sketch, and a section's total is the union of its monthly sketches. With
    a materialized join or broadcast articles, tasks build sketches locally and shuffle only those. Otherwise
    comments are pre-aggregated to one row per article and month before the join that adds their section.
    """
    crawl = Crawl.read(Inputs(spark, data_dir))
    if crawl.joins_in_place():
        comment_counts = crawl.joined("section_code").withColumn("n_comments", lit(1))
    else:
        comment_counts = crawl.per_article("comment_month")
    monthly_sketches = comment_counts.groupBy("section_code", "comment_month").agg(
        F.sum("n_comments").alias("n_comments"),
        hll_sketch_agg("article_id", HLL_LG_CONFIG_K).alias("sketch"),
    )
    return (
        monthly_sketches.withColumn(
            "comment_month", explode(array("comment_month", lit(ALL)))
        )
        .groupBy("section_code", "comment_month")
        .agg(
            F.sum("n_comments").alias("n_comments"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_articles"),
        )
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate text length quantiles per news section and labelled split, with at most 0.01% rank error."""
    inputs = Inputs(spark, data_dir)
    crawl = Crawl.read(inputs)
    with_lengths = crawl.with_comments(
        crawl.comments.withColumn("length", length("content"))
    )
    news = with_lengths.joined("section_code").selectExpr(
        "'news' AS source", "section_code AS group_name", "length"
    )
    labelled = inputs.labelled_texts().selectExpr(
        "'labelled'", "split", "zeroifnull(length(text))"
    )
    quantiles = percentile_approx(
        "length", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    group_quantiles = (
        news.union(labelled)
        .groupBy("source", "group_name")
        .agg(
            count("*").alias("n_texts"),
            map_from_arrays(lit(list(PERCENTILES)), quantiles).alias("lengths"),
        )
    )
    exploded = group_quantiles.select(
        "*", explode("lengths").alias("percentile_no", "approx_length")
    )
    return exploded.select(
        "source", "group_name", "percentile_no", "n_texts", "approx_length"
    )


def approx_frequent_words(
    spark: SparkSession, data_dir: str, share: float = FREQUENT_WORD_MIN_SHARE
) -> DataFrame:
    """Find comment words that make up at least ``share`` of a section's words, using approximate counts.

    Each task keeps one frequent-items sketch per section, so words are never shuffled. Joining comments to
    their sections needs a shuffle unless the join is materialized or the articles can be broadcast. With m
    counters, the sketch error is below 3.5 / m of the total word count. It is sized for an error of a tenth of
    ``share``, so no frequent word is missed and none below 0.8 x ``share`` is reported.
    """
    comments = Crawl.read(Inputs(spark, data_dir)).joined("section_code")
    n_reported = int(1 / (0.8 * share)) + 1
    n_counters = int(35 / share)
    section_top_words = (
        keywords.explode_words(comments, "content", "section_code")
        .groupBy("section_code")
        .agg(
            expr(f"approx_top_k(word, {n_reported}, {n_counters}) AS top"),
            count("*").alias("total_words"),
        )
    )
    exploded = section_top_words.select(
        "section_code", inline("top").alias("word", "approx_count"), "total_words"
    )
    return exploded.filter(col("approx_count") >= 0.9 * share * col("total_words"))


def sampled_weekly_ratios(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = Analysis(),
    fraction: float = 0.1,
    seed: int = 42,
    classifier: SavedClassifier = SavedClassifier(),
) -> DataFrame:
    """Estimate weekly ratios by scoring a random ``fraction`` of comments. Sampling is deterministic per ``seed``."""
    inputs = Inputs(spark, data_dir)
    crawl = Crawl.read(inputs).in_section(analysis.section)
    weekly_counts = (
        crawl.per_article("comment_week")
        .groupBy(col("comment_week").alias("week_start"))
        .agg(F.sum("n_comments").alias("n_comments"))
    )
    sampled = crawl.with_comments(
        crawl.comments.filter(uniform("comment_row", seed=seed) < fraction)
    )
    scored = score_crawl(sampled, classifier.load(inputs), analysis.section)
    estimates = ratios.aggregate_crawl_by_week(scored, analysis.threshold).select(
        "week_start",
        col("n_comments").alias("n_sampled"),
        col("total_comments").alias("n_with_emotion"),
        *ratios.ratio_columns(),
    )
    return weekly_counts.join(estimates, "week_start", "left").fillna(
        0, ["n_sampled", "n_with_emotion"]
    )
