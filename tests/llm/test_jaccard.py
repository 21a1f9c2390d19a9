"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from moodtide.llm import components as graphs
from moodtide.llm import jaccard, queries, queries_sql
from moodtide.llm.jaccard import (
    JaccardSettings,
    choose_size_boundary,
    drop_near_duplicates,
    jaccard_components,
)
from moodtide.llm.shingles import intersection_sizes, shingle_sets
from moodtide.operators.joins import lookup_join
from moodtide.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    connected_components,
    replace_random_words,
    make_records_with_duplicates,
    generate_text,
    table,
)
from tests.support import assert_same_rows, run_sql


def shingles(text, n_words):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + n_words]) for i in range(max(len(words) - n_words, 0) + 1)
    } - {()}


def brute_force_clusters(records, settings):
    sets = [shingles(text, settings.shingle_words) for _, text in records]
    edges = [
        (i, j)
        for (i, left), (j, right) in itertools.combinations(enumerate(sets), 2)
        if left and 100 * len(left & right) >= settings.min_percent * len(left | right)
    ]
    ids = [doc_id for doc_id, _ in records]
    return [
        (doc_id, len(doc_shingles), *component_info)
        for doc_id, doc_shingles, component_info in zip(
            ids, sets, connected_components(ids, edges)
        )
    ]


def make_adversarial_texts():
    """Build records that stress the similarity join.

    Includes near-duplicates of varying length around the threshold, a transitive chain, a large
    near-duplicate cluster, shared boilerplate and texts with a tiny vocabulary.
    """
    words = generate_text(1, 400).split()
    boilerplate = generate_text(2, 60)
    cluster_text = generate_text(3, 150)
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(5, 20_000),
        replace_random_words(generate_text(5, 20_000), 100, 5),
    ]
    texts += [" ".join(words[:length]) for length in range(1, 40)]
    texts += [" ".join(words[start : start + 102]) for start in range(100, 290, 5)]
    texts += [
        replace_random_words(generate_text(size, size), n, n)
        for size in (30, 60, 120, 500)
        for n in range(0, size // 25 + 2)
    ]
    texts += [f"{boilerplate} {generate_text(100 + n, n)}" for n in range(25)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(3, 60))) for _ in range(40)]
    texts += [replace_random_words(cluster_text, n % 4, n) for n in range(90)]
    rng.shuffle(texts)
    return make_records_with_duplicates([*texts, cluster_text.upper()])


@pytest.mark.parametrize(
    "settings",
    [
        JaccardSettings(3, 90, block_sets=20, boundary=100),
        JaccardSettings(boundary=0),
        JaccardSettings(1, 51),
    ],
    ids=["both_kinds_in_blocks", "all_large", "single_words"],
)
def test_components_and_link_counts_match_brute_force(spark, no_broadcasts, settings):
    records = make_adversarial_texts()
    assert to_multiset(
        jaccard_components(table(spark, records), settings)
    ) == to_multiset(brute_force_clusters(records, settings))


def test_signature_count_stays_bounded_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    join_inputs = {}

    def spy_lookup_join(facts, lookup, key, **options):
        join_inputs[key] = facts, lookup
        return lookup_join(facts, lookup, key, **options)

    monkeypatch.setattr(jaccard, "lookup_join", spy_lookup_join)
    paired_texts = [
        replace_random_words(generate_text(n // 2, 300), 1, n) for n in range(100)
    ]
    cluster_texts = [
        replace_random_words(generate_text(99, 300), 1 + n % 3, n) for n in range(100)
    ]
    records = make_records_with_duplicates(paired_texts + cluster_texts)
    settings = JaccardSettings(3, 90)
    assert to_multiset(
        jaccard_components(table(spark, records), settings)
    ) == to_multiset(brute_force_clusters(records, settings))
    entries, posting_lists = join_inputs["signature"]
    assert posting_lists.count() <= len(records)
    assert entries.count() <= 30 * len(records)


def test_report_matches_sql(spark, data_dir):
    assert_same_rows(
        queries.jaccard_join(spark, data_dir),
        run_sql(data_dir, queries_sql.JACCARD_COMPONENTS),
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 200)
    records = [
        (5, text),
        (2, replace_random_words(text, 1, 1)),
        (2, replace_random_words(text, 1, 1)),
        (None, text),
        (7, None),
        (8, ""),
        (9, "own"),
    ]
    docs = table(spark, records)
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        table(spark, [records[1], *records[4:]])
    )


def test_skipping_intra_cluster_edges_keeps_same_documents(spark, no_broadcasts):
    records = make_adversarial_texts()[:-3]
    settings = JaccardSettings(3, 88, block_sets=5)
    expected_ids = [
        (doc_id,)
        for doc_id, _, component_id, _ in brute_force_clusters(records, settings)
        if doc_id == component_id
    ]
    assert to_multiset(
        drop_near_duplicates(table(spark, records), settings).select("doc_id")
    ) == to_multiset(expected_ids)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(table(spark, [])).collect() == []


def test_size_boundary_minimises_estimated_cost(spark):
    def compute_boundary(*set_stats):
        records = [
            (size, list(range(prefix_length)), float(n_entries))
            for size, prefix_length, n_entries in set_stats
        ]
        return choose_size_boundary(
            create_small_dataframe(
                spark,
                records,
                "n_shingles long, prefix array<long>, list_entries double",
            )
        )

    assert compute_boundary((10, 3, 6), (40, 4, 8), (200, 20, 40)) == 40
    assert (
        compute_boundary((10, 3, 6), (40, 6, 12), (200, 20, 9000), (5000, 500, 10**9))
        == 200
    )


def test_shingle_intersection_sizes_match_python_sets():
    texts = [
        *EDGE_CASE_TEXTS,
        "A b\x0bC d",
        "a b c",
        "É a b",
        "é a b",
        "abcdefghi j k",
        "abcdefghj j k",
        "a\x00 b c",
    ]
    hashes, offsets = shingle_sets(pa.array(texts), 3)
    hash_lists = pa.chunked_array([pa.array(np.split(hashes, offsets[1:-1]))])
    sets = [shingles(text, 3) for text in texts]
    assert intersection_sizes(hash_lists, hash_lists).tolist() == [
        [len(left & right) for right in sets] for left in sets
    ]


def test_connected_components_handles_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(60), 60)
    edges = [
        *itertools.pairwise(path_nodes),
        *((leaf, 999) for leaf in range(100, 400)),
        (2000, 2000),
    ]
    roots = graphs.connected_components(
        create_small_dataframe(spark, edges, "node long, root long")
    )
    assert dict(roots.collect()) == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )


def test_rejects_threshold_of_50_percent_or_less():
    with pytest.raises(ValueError, match="min_percent"):
        JaccardSettings(min_percent=50)
