"""Top-k ranking with a total order, so tie-breaking does not depend on partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct


def top_k(
    df: DataFrame,
    k: int,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark limits each task's output to ``k`` rows per group before the shuffle, so a large group is never
    shuffled to a single partition in full.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def collect_in_rank_order(value_col: Column | str, rank_col: str) -> Column:
    """Aggregate a top-k group's values into an array ordered by ``rank_col``."""
    value_col = col(value_col) if isinstance(value_col, str) else value_col
    return sort_array(collect_list(struct(rank_col, value_col.alias("value"))))["value"]
