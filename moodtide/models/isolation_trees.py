"""Build isolation trees from small samples and score points with them, for use on executors.

Each tree is a complete binary tree stored in arrays: the root is node 1, and node i has children 2i and 2i + 1.
"""

import math
from typing import NamedTuple

import numpy as np

# Round scores to six decimals so that an exact percentile needs at most a million counters for any input.
SCORE_DECIMALS = 6


class IsolationTrees(NamedTuple):
    """Arrays indexed by tree and node. ``path`` is a leaf's path length divided by the average path length."""

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray


def build_trees(samples: np.ndarray, rng: np.random.Generator) -> IsolationTrees:
    """Build one tree per sample (tree x row x feature), level by level across all trees.

    A node with identical rows splits at infinity, so they reach the leaf level without increasing their path length.
    """
    n_trees, n_rows, n_features = samples.shape
    n_levels = math.ceil(math.log2(n_rows))
    shape = (n_trees, 2 ** (n_levels + 1))
    feature = np.zeros(shape, dtype=int)
    split = np.zeros(shape)
    depth = np.zeros(shape)
    tree = np.arange(n_trees)[:, np.newaxis]
    row = np.arange(n_rows)
    node = np.ones((n_trees, n_rows), dtype=int)
    for width in 2 ** np.arange(n_levels):
        level = slice(width, 2 * width)
        next_level = slice(2 * width, 4 * width)
        # Compute the min and max of each feature for every node at this level.
        mins = np.full((n_trees, width, n_features), np.inf)
        maxs = -mins
        np.minimum.at(mins, (tree, node - width), samples)
        np.maximum.at(maxs, (tree, node - width), samples)
        # Pick a random non-constant feature and a random split value within its range.
        feature[:, level] = np.where(mins < maxs, rng.random(mins.shape), -1).argmax(
            axis=2
        )
        feature_index = tree, np.arange(width), feature[:, level]
        span = np.maximum(maxs[feature_index] - mins[feature_index], 0)
        split[:, level] = np.where(
            span > 0, mins[feature_index] + span * rng.random(span.shape), np.inf
        )
        depth[:, next_level] = (depth[:, level] + (span > 0)).repeat(2, axis=1)
        node = 2 * node + (samples[tree, row, feature[tree, node]] > split[tree, node])

    if n_rows == 1:
        return IsolationTrees(feature, split, np.ones(shape))
    leaf_sizes = np.zeros(shape)
    np.add.at(leaf_sizes, (tree, node), 1)
    return IsolationTrees(
        feature,
        split,
        (depth + _average_path_length(leaf_sizes))
        / _average_path_length(np.array(n_rows)),
    )


def anomaly_scores(trees: IsolationTrees, points: np.ndarray) -> np.ndarray:
    """Return anomaly scores between 0 and 1. A shorter mean path length gives a higher score."""
    n_trees, n_nodes = trees.path.shape
    row = np.arange(len(points))
    total_path_lengths = np.zeros(len(points))
    for feature, split, path_lengths in zip(*trees):
        node = np.ones(len(points), dtype=int)
        for _ in range(int(math.log2(n_nodes)) - 1):
            node = 2 * node + (points[row, feature[node]] > split[node])
        total_path_lengths += path_lengths[node]
    return np.round(2 ** (-total_path_lengths / n_trees), SCORE_DECIMALS)


def _average_path_length(sizes: np.ndarray) -> np.ndarray:
    """Return the expected path length to isolate a row in a random tree, for each sample size."""
    harmonic = np.log(np.maximum(sizes - 1, 1)) + np.euler_gamma
    return np.where(
        sizes > 2, 2 * harmonic - 2 * (sizes - 1) / np.maximum(sizes, 1), sizes == 2
    )
