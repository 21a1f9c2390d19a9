"""Distribution summaries of integer measures, computed from value counts rather than raw rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, when, zeroifnull

ALL = "all"


def aggregate_with_total(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` and append a grand total row labelled 'all', even for empty input."""
    grand_total = df.agg(*aggregates).select(lit(ALL).alias(key), "*")
    return df.groupBy(key).agg(*aggregates).union(grand_total)


def equal_width_histogram(
    counts: DataFrame,
    by: Sequence[str],
    value_column: str,
    count_column: str,
    n_bins: int,
) -> DataFrame:
    """Build a histogram of an integer column per group, with ``n_bins`` equal-width bins including empty ones.

    Bins are left-closed and right-open, except the last, which is closed. A single-value range is padded
    by 0.5 on each side. Bins are assigned with integer arithmetic to avoid rounding errors at the edges.
    Returns ``bin_no``, ``bin_start``, ``bin_end``, the summed ``count_column`` and the group's ``mean``.
    """
    ranges = counts.groupBy(*by).agg(
        F.min(value_column).cast("bigint").alias("lo"),
        F.max(value_column).cast("bigint").alias("hi"),
        (F.sum(col(value_column) * col(count_column)) / F.sum(count_column)).alias(
            "mean"
        ),
    )
    bin_no = expr(
        f"1 + IF(lo = hi, {n_bins // 2}, least(({value_column} - lo) * {n_bins} DIV (hi - lo), {n_bins - 1}))"
    )
    bin_counts = (
        counts.join(ranges, list(by))
        .groupBy(*by, bin_no.cast("int").alias("bin_no"))
        .agg(F.sum(count_column).alias(count_column))
    )
    bins = ranges.withColumn("bin_no", explode(sequence(lit(1), lit(n_bins))))
    padding = when(col("lo") == col("hi"), 0.5).otherwise(0.0)
    start = col("lo") - padding
    span = col("hi") - col("lo") + 2 * padding
    return bins.join(bin_counts, [*by, "bin_no"], "left").select(
        *by,
        "bin_no",
        (start + (col("bin_no") - 1) * span / n_bins).alias("bin_start"),
        (start + col("bin_no") * span / n_bins).alias("bin_end"),
        zeroifnull(count_column).alias(count_column),
        "mean",
    )


def fill_gaps(
    counts: DataFrame, by: Sequence[str], value_column: str, count_column: str
) -> DataFrame:
    """Add a zero-count row for each integer missing from ``value_column`` between 1 and the group's maximum."""
    max_values = (
        counts.groupBy(*by)
        .agg(F.max(value_column).alias(value_column))
        .filter(col(value_column) >= 1)
    )
    zeros = max_values.select(
        *by,
        explode(sequence(lit(1), value_column)).alias(value_column),
        lit(0).alias(count_column),
    )
    return (
        counts.unionByName(zeros)
        .groupBy(*by, value_column)
        .agg(F.sum(count_column).alias(count_column))
    )
