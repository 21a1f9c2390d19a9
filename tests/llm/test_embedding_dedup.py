"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from moodtide.llm import queries
from moodtide.llm.embedding_dedup import GraphSettings, embedding_components
from moodtide.llm.hnsw import Graph
from tests.llm.corpus import to_multiset, connected_components, table
from tests.support import index_by_key

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(n_singletons, cluster_sizes, noise, n_dimensions=64):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((n_singletons + len(cluster_sizes), n_dimensions))
    vectors = np.repeat(centres, [1] * n_singletons + cluster_sizes, axis=0)
    vectors = rng.permutation(vectors + noise * rng.standard_normal(vectors.shape))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_clusters(vectors):
    return connected_components(
        range(len(vectors)), np.argwhere(np.triu(vectors @ vectors.T >= 0.9, 1))
    )


@pytest.mark.parametrize(
    "settings",
    [GraphSettings(), GraphSettings(first_beam=1, min_shards=1, shard_size=3000)],
    ids=["usual", "narrow"],
)
def test_recall_is_high_without_false_positives(spark, no_broadcasts, settings):
    vectors = make_clustered_vectors(4000, [2] * 300 + [5] * 40 + [600], noise=0.3)
    rows_by_id = index_by_key(
        embedding_components(
            table(spark, enumerate(vectors.tolist()), SCHEMA), settings
        ),
        "vec_id",
    )
    n_found = np.array([rows_by_id[i]["n_links"] for i in range(len(vectors))])
    true_component, n_true = np.array(brute_force_clusters(vectors)).T
    assert (n_found <= n_true).all()
    assert (
        n_found.sum() / n_true.sum() > 0.98
        and np.mean(n_found[n_true > 0] / n_true[n_true > 0]) > 0.95
    )
    assert all(
        true_component[row["component_id"]] == true_component[i]
        for i, row in rows_by_id.items()
    )


def test_shards_below_min_recall_fall_back_to_exact_search(spark):
    vectors = make_clustered_vectors(300, [2] * 50 + [100], noise=0.33)
    result = embedding_components(
        table(spark, enumerate(vectors.tolist()), SCHEMA), GraphSettings(min_recall=2)
    )
    assert to_multiset(result) == to_multiset(
        [
            (i, n_links, root, i == root)
            for i, (root, n_links) in enumerate(brute_force_clusters(vectors))
        ]
    )


def test_handles_edge_case_vectors_threshold_ties_and_duplicates(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 0.0, 0.0],
        [1.0, nan, 0.0, 0.0],
        [inf, 0.0, 0.0, 0.0],
    ] * 2
    axis = [1.0, 0.0, 0.0, 0.0]
    at_threshold = [9.0, 3.0, 3.0, 1.0]
    below_threshold = [8.99, -3.0, -3.0, -1.0]
    records = [
        (1, axis),
        (1, axis),
        (None, axis),
        (2, [1e300, 0.0, 0.0, 0.0]),
        (3, at_threshold),
        (4, below_threshold),
    ]
    records += [
        (5, [1.0, 0.0]),
        (6, [1e-320, 0.0]),
        (7, [-2.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    expected = (
        [(1, 4, 1, True)] * 2
        + [(i, 4, 1, False) for i in (None, 2, 3)]
        + [(5, 1, 5, True), (6, 1, 5, False)]
    )
    expected += [(i, 0, i, True) for i in (4, 7, *range(10, 22))]
    assert to_multiset(
        embedding_components(table(spark, records, SCHEMA))
    ) == to_multiset(expected)


def test_hnsw_builds_layers_and_finds_nearest_neighbours():
    vectors = make_clustered_vectors(3000, [], noise=0, n_dimensions=16).astype(
        np.float32
    )
    graph = Graph.build(vectors[200:])
    query_vectors = vectors[:200]
    nodes, _ = graph.search(query_vectors, beam=32)
    assert [len(layer) for layer in graph.layers] == [10, 175, 2800]
    assert (
        np.mean(
            (nodes == (query_vectors @ graph.vectors.T).argmax(axis=1)[:, None]).any(
                axis=1
            )
        )
        > 0.95
    )


def test_range_search_finds_all_near_duplicates_despite_degree_limit():
    singletons = make_clustered_vectors(1000, [], noise=0)
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [singletons, singletons[0] + 0.02 * rng.standard_normal((300, 64))]
    )
    graph = Graph.build(
        (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    )
    neighbours = np.concatenate(
        [nodes for _, nodes in graph.within(graph.vectors[-1:], 0.9, beam=32)]
    )
    assert sorted(neighbours) == [0, *range(1000, 1300)]


def test_report_matches_brute_force(spark, data_dir, records_of):
    ids, vectors = zip(*sorted(records_of("embeddings", "vec_id", "embedding")))
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = [
        (ids[i], n_links, ids[root], i == root)
        for i, (root, n_links) in enumerate(brute_force_clusters(unit_vectors))
    ]
    assert to_multiset(
        queries.embedding_near_duplicates(spark, data_dir)
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(table(spark, [], SCHEMA)).collect() == []
