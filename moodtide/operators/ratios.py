"""Weighted emotion ratios.

A comment with k emotions contributes a weight of 1/k to each. Weights are stored in integer units of
1/840, since 840 is divisible by every k up to eight. Totals therefore sum exactly and in any order
across tasks, articles and batches, and equal ratios are bitwise identical.

In a totals row, ``n_comments`` counts all comments and ``total_comments`` those with an emotion. For each
emotion, ``*_comments`` counts the comments that have it and ``*_units`` sums their weights.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from moodtide import emotions
from moodtide.functions.labels import for_each_emotion, explode_emotions
from moodtide.functions.scores import threshold_flags
from moodtide.operators.crawl import Crawl

UNITS_PER_COMMENT = math.lcm(*range(1, emotions.COUNT + 1))

# Minimum number of comments with an emotion that a group needs for a reliable ratio.
MIN_COMMENTS = 50

COMMENT_COUNT_COLUMNS = tuple(f"{name}_comments" for name in emotions.COLUMNS)
WEIGHT_UNIT_COLUMNS = tuple(f"{name}_units" for name in emotions.COLUMNS)
TOTALS_COLUMNS = (
    "n_comments",
    "total_comments",
    *COMMENT_COUNT_COLUMNS,
    *WEIGHT_UNIT_COLUMNS,
)


def _with_weights(comments: DataFrame, threshold: float | str) -> DataFrame:
    """Derive each comment's emotion flags (``has``) and weight per flagged emotion (``units``) from ``pred_probs``."""
    return (
        comments.withColumn("has", threshold_flags("pred_probs", threshold))
        .withColumn(
            "n_emotions", F.expr(" + ".join(for_each_emotion("int(get(has, {id}))")))
        )
        .withColumn("units", F.expr(f"{UNITS_PER_COMMENT} DIV greatest(n_emotions, 1)"))
    )


def _weight_aggregates() -> list[Column]:
    agg_exprs = (
        "count_if(n_emotions > 0) AS total_comments",
        *for_each_emotion("count_if(get(has, {id})) AS {column}_comments"),
        *for_each_emotion("sum(IF(get(has, {id}), units, 0)) AS {column}_units"),
    )
    return [F.expr(expr) for expr in agg_exprs]


def aggregate_by_article(
    scored: Crawl, threshold: float | str, *keys: Column | str
) -> DataFrame:
    """Compute totals per article and ``keys`` for a crawl whose comments have ``pred_probs``."""
    weighted = scored.with_comments(_with_weights(scored.comments, threshold))
    return weighted.per_article(*keys, totals=_weight_aggregates())


def aggregate_by_article_week(
    scored: Crawl, threshold: float | str, *keys: str
) -> DataFrame:
    return aggregate_by_article(
        scored, threshold, col("comment_week").alias("week_start"), *keys
    )


def sum_totals() -> list[Column]:
    """Return aggregate expressions that sum each totals column."""
    return [F.expr(f"sum({name}) AS {name}") for name in TOTALS_COLUMNS]


def roll_up(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(*sum_totals())


def aggregate_crawl_by_week(
    scored: Crawl, threshold: float | str, *keys: str
) -> DataFrame:
    """Compute totals per ``section_code``, ``week_start`` and ``keys``, including low-volume weeks."""
    return roll_up(
        aggregate_by_article_week(scored, threshold, *keys),
        "section_code",
        "week_start",
        *keys,
    )


def aggregate_comments_by_week(
    scored_comments: DataFrame, threshold: float
) -> DataFrame:
    """Compute the same totals as :func:`aggregate_crawl_by_week` from scored comments that have ``section_code``."""
    grouped = _with_weights(scored_comments, threshold).groupBy(
        "section_code", col("comment_week").alias("week_start")
    )
    return grouped.agg(count("*").alias("n_comments"), *_weight_aggregates())


def filter_by_min_comments(
    totals: DataFrame, min_comments: int = MIN_COMMENTS
) -> DataFrame:
    return totals.filter(col("total_comments") >= max(min_comments, 1))


def ratio(*emotion_ids: int) -> Column:
    """Return the given emotions' combined percentage of a row's total weight, or null if the total is zero."""
    return F.expr(_ratio_sql(" + ".join(WEIGHT_UNIT_COLUMNS[i] for i in emotion_ids)))


def ratio_columns() -> list[Column]:
    """Return the eight ratio columns, each named after its emotion. They sum to 100."""
    return [
        F.expr(expr)
        for expr in for_each_emotion(_ratio_sql("{column}_units") + " AS {column}")
    ]


def by_emotion(totals: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot each totals row into eight rows with ``emotion_id``, ``emotion_comments`` and ``ratio``."""
    return totals.select(
        *id_cols,
        explode_emotions(
            emotion_comments="{column}_comments", ratio=_ratio_sql("{column}_units")
        ),
    )


def _ratio_sql(units: str) -> str:
    return f"try_divide(100 * ({units}), {UNITS_PER_COMMENT} * total_comments)"
