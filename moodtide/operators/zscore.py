"""Z-score anomaly detection for weekly time series."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_samp, try_divide, when

ALPHA = 0.05


def critical_value(alpha: float = ALPHA) -> float:
    """Return the two-sided critical value at significance level ``alpha`` (about 1.96 for 0.05)."""
    return NormalDist().inv_cdf(1 - alpha / 2)


def with_z_scores(
    series: DataFrame,
    partition_by: Sequence[str],
    value_col: str = "ratio",
    alpha: float = ALPHA,
) -> DataFrame:
    """Add ``z_score`` and ``is_z`` within each series identified by ``partition_by``.

    The score uses the sample standard deviation and is null for a constant series. No score exceeds
    (n - 1) / sqrt(n), so series of five weeks or fewer are never flagged at the default ``alpha``. A series
    has one row per week, so window size is bounded by the number of weeks rather than comments.
    """
    window = Window.partitionBy(*partition_by)
    has_variance = F.min(value_col).over(window) < F.max(value_col).over(window)
    z_score = try_divide(
        col(value_col) - avg(value_col).over(window),
        stddev_samp(value_col).over(window),
    )
    scored = series.withColumn("z_score", when(has_variance, z_score))
    return scored.withColumn(
        "is_z", coalesce(F.abs("z_score") > critical_value(alpha), lit(False))
    )
