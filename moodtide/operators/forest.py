"""Isolation Forest anomaly detection (Liu, Ting and Zhou, ICDM 2008).

:func:`score_series` fits many small forests in parallel, one per weekly series.
:func:`score_population` fits one forest for a table of any size. Both are deterministic for a given
seed, regardless of row order or partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, lit, percentile, sequence
from pyspark.sql.types import StructType

from moodtide.functions.numbers import uniform
from moodtide.models import batches, isolation_trees
from moodtide.models.isolation_trees import IsolationTrees
from moodtide.operators.ranking import top_k
from moodtide.session import materialize

TREE_SCHEMA = (
    "tree bigint, feature array<bigint>, split array<double>, path array<double>"
)


@dataclass(frozen=True)
class ForestSettings:
    n_trees: int = 100
    sample_size: int = 256
    contamination: float = 0.1
    seed: int = 42


def score_series(
    series: DataFrame,
    by: Sequence[str],
    feature_columns: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Add ``if_score`` and ``is_if``, fitting one forest per series identified by the ``by`` columns.

    Each series is processed as a single group, so its length must be bounded, e.g. one row per calendar week.
    """

    def score_group(weeks: pa.Table) -> pa.Table:
        weeks = weeks.sort_by([(name, "ascending") for name in feature_columns])
        points = np.column_stack(
            [weeks[name].to_numpy() for name in feature_columns]
        ).astype(float)
        rng = np.random.default_rng(settings.seed)
        sample_indices = rng.random((settings.n_trees, len(points))).argsort(axis=1)[
            :, : settings.sample_size
        ]
        scores = isolation_trees.anomaly_scores(
            isolation_trees.build_trees(points[sample_indices], rng), points
        )
        flags = scores > np.quantile(scores, 1 - settings.contamination)
        return weeks.append_column("if_score", pa.array(scores)).append_column(
            "is_if", pa.array(flags)
        )

    schema = (
        StructType(list(series.schema))
        .add("if_score", "double")
        .add("is_if", "boolean")
    )
    return series.groupBy(*by).applyInArrow(score_group, schema)


def score_population(
    df: DataFrame,
    key: str,
    features_column: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Add ``if_score`` and ``is_if`` to rows with a unique ``key`` and a feature array in ``features_column``.

    Trees are fitted in parallel, each on its own sample. The forest's size depends only on the settings,
    so it is broadcast and rows are scored without a shuffle.
    """
    df = materialize(df)
    n_rows = df.count()
    if not n_rows:
        return df.withColumns({"if_score": lit(0.5), "is_if": lit(False)})

    samples = _draw_samples(df.select(key, features_column), key, n_rows, settings)
    # Broadcast a plain tuple so executors can unpickle it without this package.
    forest = df.sparkSession.sparkContext.broadcast(
        tuple(_fit_forest(samples, features_column, settings.seed))
    )

    @arrow_udf("double")
    def isolation_score(points: pa.Array) -> pa.Array:
        return pa.array(
            isolation_trees.anomaly_scores(
                IsolationTrees(*forest.value), batches.to_matrix(points)
            )
        )

    scored = materialize(df.withColumn("if_score", isolation_score(features_column)))
    threshold = scored.agg(percentile("if_score", 1 - settings.contamination)).first()[
        0
    ]
    return scored.withColumn("is_if", col("if_score") > threshold)


def _draw_samples(
    df: DataFrame, key: str, n_rows: int, settings: ForestSettings
) -> DataFrame:
    """Sample without replacement for each tree by keeping the rows with the lowest random draws.

    Only draws below a conservative cutoff are ranked, so the cost after the scan does not grow with the table.
    """
    cutoff = 4 * (settings.sample_size + 16) / n_rows
    candidates = (
        df.withColumn("tree", explode(sequence(lit(1), lit(settings.n_trees))))
        .withColumn("draw", uniform(key, "tree", seed=settings.seed))
        .filter(col("draw") < cutoff)
    )
    return top_k(candidates, settings.sample_size, ["tree"], ["draw", key], "position")


def _fit_forest(samples: DataFrame, features_column: str, seed: int) -> IsolationTrees:
    """Fit one tree per sample on the executors and collect one row per tree to the driver."""

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree_id = sample["tree"][0].as_py()
        points = batches.to_matrix(sample.sort_by("position")[features_column])
        tree = isolation_trees.build_trees(
            points[np.newaxis], np.random.default_rng([seed, tree_id])
        )
        return pa.table(
            {"tree": [tree_id]}
            | {name: nodes.tolist() for name, nodes in tree._asdict().items()}
        )

    trees = (
        samples.groupBy("tree")
        .applyInArrow(fit_tree, TREE_SCHEMA)
        .toArrow()
        .sort_by("tree")
    )
    return IsolationTrees(
        *(batches.to_matrix(trees[name]) for name in IsolationTrees._fields)
    )
