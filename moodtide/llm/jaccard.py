"""Exact Jaccard self-join on word shingles, using the size-aware method (Deng, Tao and Li, SIGMOD 2018).

1. Deduplicate documents with identical shingle sets.
2. Reduce each set to a *prefix* of rare shingles, such that similar sets share at least two prefix shingles.
3. Generate candidates. Small sets enumerate the shingle pairs in their prefix and join on them. Large sets have
   too many pairs, so they scan single-shingle posting lists. The size boundary is chosen by cost.
   Shingles that occur in roughly the same sets form a *family* and share posting lists, so near duplicates
   match a few times instead of once per shingle pair.
4. Group related posting lists and their members' full sets under one partition key, the *hub*. Each hub's tasks
   verify candidates block by block, and return link counts and a spanning forest rather than all pairs.

The only approximation is hashing: shingles are compared by 64-bit hashes and full sets by 128-bit digests.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    log2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from moodtide.llm import arrays, components
from moodtide.llm.frames import (
    keyed_documents,
    keyed_texts,
    map_texts,
    exclude_rows,
    materialize,
)
from moodtide.llm.shingles import intersection_sizes, shingle_sets
from moodtide.operators.joins import lookup_join, sparse_join

SUBSET_SIZE = 2
LONGEST_ENUMERATED_PREFIX = 64


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for linking sets of ``shingle_words``-word shingles at a Jaccard index of ``min_percent`` or more.

    The other settings only affect performance. Each task compares two blocks of about ``block_sets`` sets and
    ``block_elements`` elements. ``boundary`` overrides the cost-based choice of the maximum size of a small set.
    """

    shingle_words: int = 5
    min_percent: int = 80
    block_sets: int = 768
    block_elements: int = 400_000
    boundary: int | None = None

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word or more, and min_percent must be from 51 to 100"
            )


def jaccard_components(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Compute ``n_shingles``, ``component_id`` and ``n_links`` for each row with ``doc_id`` and ``text``.

    ``component_id`` is the smallest id in the row's connected component, including its own. ``n_links`` counts
    the other similar rows, including duplicates and rows exactly at the threshold. Null, empty and blank texts
    have no shingles and no links.
    """
    clustered = _assign_components(docs, settings, _find_all_links)
    return clustered.select("row.doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` per component, with all columns. Ties are broken arbitrarily."""
    linked_rows = materialize(
        _assign_components(docs, settings, _find_spanning_links).filter("n_links > 0")
    )
    min_id_rows = linked_rows.filter(col("row.doc_id").eqNullSafe(col("component_id")))
    canonical_keys = materialize(
        min_id_rows.groupBy("root").agg(F.min("row").alias("row"))
    )
    canonical_docs = sparse_join(
        keyed_documents(docs), canonical_keys, "row", "left_semi"
    ).dropDuplicates(["row"])
    return exclude_rows(docs, linked_rows).union(canonical_docs.select("doc.*"))


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the set size cutoff between subset enumeration and posting list scans that reads the fewest entries."""
    prefix_length = F.size("prefix").cast("long")
    size_bucket = ceil(4 * log2("n_shingles"))
    bucket_stats = prefixes.groupBy(size_bucket).agg(
        F.max("n_shingles").alias("size"),
        F.max(prefix_length).alias("longest_prefix"),
        F.sum(col("list_entries") - prefix_length * (prefix_length - 1) / 2).alias(
            "saving"
        ),
    )
    boundary, best_saving, total_saving = 0, 0, 0
    for bucket in sorted(bucket_stats.collect(), key=lambda row: row.size):
        if bucket.longest_prefix > LONGEST_ENUMERATED_PREFIX:
            break
        total_saving += bucket.saving
        if total_saving > best_saving:
            boundary, best_saving = bucket.size, total_saving
    return boundary


def _assign_components(
    docs: DataFrame, settings: JaccardSettings, find_links: Callable
) -> DataFrame:
    texts = keyed_texts(docs)
    summarise = partial(_summarise_shingle_sets, settings=settings)
    summaries = materialize(
        map_texts(
            texts,
            summarise,
            "n_shingles long, digest binary, head array<long>, n_needed int",
        )
    )
    non_empty = summaries.filter("n_shingles > 0")
    sets = components.deduplicate_by_digest(
        non_empty, "row.doc_id", "row", "n_shingles", "head", "n_needed"
    )

    candidates = materialize(
        _with_hubs(_with_signatures(materialize(_build_prefixes(sets)), settings))
    )
    candidate_texts = (
        sparse_join(texts, candidates, "row").dropDuplicates(["row"]).drop("row")
    )
    full_sets = map_texts(
        candidate_texts,
        partial(_build_full_shingle_sets, settings=settings),
        "shingles array<long>",
    )
    at_hubs = materialize(full_sets).withColumn("hub", explode("hubs"))
    set_components = components.compute_item_components(
        sets, find_links(at_hubs, settings)
    )
    return components.with_components(
        summaries.select("row", "n_shingles", "digest"), set_components, "row.doc_id"
    )


def _summarise_shingle_sets(texts: pa.Array, settings: JaccardSettings) -> tuple:
    """Return each set's size, digest, ``head`` and ``n_needed``, the minimum overlap with any similar set's head.

    The head holds the smallest hashes: as many as a similar set may be missing, plus a margin. Only head shingles
    are counted across the corpus, which avoids most of the shuffle.
    """

    def compute_margin(size: np.ndarray) -> np.ndarray:
        return 16 + size // (3 * settings.shingle_words)

    hashes, offsets = shingle_sets(texts, settings.shingle_words)
    sizes = np.diff(offsets)
    min_overlap = -(-sizes * settings.min_percent // 100)
    head_sizes = np.minimum(sizes, sizes - min_overlap + compute_margin(sizes))
    heads = arrays.to_list_array(
        hashes[arrays.concat_ranges(offsets[:-1], head_sizes)],
        arrays.lengths_to_offsets(head_sizes),
    )
    digests = [
        xxhash.xxh3_128_digest(values) for values in np.split(hashes, offsets[1:-1])
    ]
    return sizes, digests, heads, np.minimum(min_overlap, compute_margin(min_overlap))


def _build_full_shingle_sets(
    texts: pa.Array, settings: JaccardSettings
) -> list[pa.Array]:
    return [arrays.to_list_array(*shingle_sets(texts, settings.shingle_words))]


def _build_prefixes(sets: DataFrame) -> DataFrame:
    """Return the candidate sets with their ``prefix`` and its total posting list length, ``list_entries``.

    Shingles found in only one head cannot match. The most frequent of the rest are pruned, as long as two of the
    required matches are guaranteed to remain. This keeps boilerplate out of the posting lists.

    ``families`` holds the family of each prefix shingle, sorted ascending. A family is the hash of the minimum and
    maximum node containing the shingle, so equal shingles always share one and unrelated shingles rarely do.
    """
    postings = sets.select("node", explode("head").alias("shingle"))
    family = xxhash64(F.min("node"), F.max("node")).alias("family")
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("count"), family)
        .filter("count > 1")
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle", "family")))
    shared_by_node = (
        lookup_join(postings, shared_shingles, "shingle", spread_by="node")
        .groupBy("node")
        .agg(rarest_first.alias("shared"))
    )

    enriched = shared_by_node.join(
        sets.select("node", "row", "copies", "n_shingles", "n_needed"), "node"
    )
    prefix = F.slice("shared", 1, F.size("shared") - col("n_needed") + SUBSET_SIZE)
    n_entries = aggregate(prefix["count"], lit(0.0), lambda acc, count: acc + count)
    families = sort_array(prefix["family"]).alias("families")
    return enriched.filter(F.size("shared") >= col("n_needed")).select(
        "node",
        "row",
        "copies",
        "n_shingles",
        prefix["shingle"].alias("prefix"),
        families,
        n_entries.alias("list_entries"),
    )


def _with_signatures(prefixes: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Add ``subsets`` for small sets and ``postings`` for sets that are large or can match a large set.

    Subsets are keyed by the families of their two shingles and deduplicated on that key.
    A set's ``signatures`` are its subsets and the distinct families of its postings.
    """
    boundary = (
        choose_size_boundary(prefixes)
        if settings.boundary is None
        else settings.boundary
    )
    families = array_distinct("families")
    empty_array = array().cast("array<long>")

    def hash_family_pairs(first: Column) -> Column:
        remaining = F.slice(
            "families",
            array_position("families", first).cast("int") + 1,
            F.size("families"),
        )
        return transform(
            array_distinct(remaining), lambda second: xxhash64(first, second)
        )

    is_small = col("n_shingles") <= boundary
    needs_postings = 100 * col("n_shingles") > settings.min_percent * boundary
    indexed_sets = prefixes.withColumns(
        {
            "subsets": when(
                is_small, flatten(transform(families, hash_family_pairs))
            ).otherwise(empty_array),
            "postings": when(needs_postings, col("prefix")).otherwise(empty_array),
        }
    )
    signatures = concat(
        "subsets", when(needs_postings, families).otherwise(empty_array)
    )
    return indexed_sets.withColumn("signatures", signatures).drop(
        "prefix", "families", "list_entries"
    )


def _with_hubs(indexed_sets: DataFrame) -> DataFrame:
    """Keep the sets that share a signature, and add the ``hubs`` of their posting lists.

    A list's leader is its smallest node, and its hub is the smallest node sharing any list with that leader.
    The lists of a near-duplicate cluster therefore map to the same hub, and each set is shuffled there once.
    """
    entries = indexed_sets.select("node", explode("signatures").alias("signature"))
    signature_stats = entries.groupBy("signature").agg(
        F.min("node").alias("leader"), F.count("*").alias("n_sets")
    )
    leaders = materialize(signature_stats.filter("n_sets > 1").drop("n_sets"))
    node_leaders = materialize(
        lookup_join(entries, leaders, "signature", spread_by="node")
        .drop("signature")
        .distinct()
    )
    leader_hubs = node_leaders.groupBy(col("node").alias("leader")).agg(
        F.min("leader").alias("hub")
    )
    node_hubs = lookup_join(node_leaders, leader_hubs, "leader", spread_by="node")
    return indexed_sets.drop("signatures").join(
        node_hubs.groupBy("node").agg(collect_set("hub").alias("hubs")), "node"
    )


def _find_all_links(at_hubs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Count all links by joining every pair of blocks within each hub."""
    blocked = _assign_blocks(at_hubs.withColumn("is_open", lit(True)), settings)
    return _join_tiles(blocked, col("n_open"), settings)


def _find_spanning_links(at_hubs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Find enough links to recover the connected components, in linear time for a large near-duplicate cluster.

    The first pass compares all sets in a hub with its first block. Sets that end up in the hub's largest component
    need not be compared with each other. The second pass compares only the unresolved (open) sets with the rest.
    """
    blocked = _assign_blocks(at_hubs.withColumn("is_open", lit(True)), settings)
    initial_links = materialize(_join_tiles(blocked, lit(1), settings))
    remaining = blocked.filter("block > 0")
    if remaining.isEmpty():
        return initial_links
    roots = materialize(
        remaining.select("hub", "node").join(
            components.connected_components(initial_links), "node"
        )
    )
    component_sizes = roots.groupBy("hub", "root").count()
    largest_components = component_sizes.groupBy("hub").agg(
        F.max(struct("count", "root"))["root"].alias("largest")
    )
    resolved = materialize(
        lookup_join(roots, largest_components, "hub", spread_by="node")
        .filter("root = largest")
        .drop("largest")
    )
    with_roots = remaining.select(at_hubs.columns).join(
        resolved, ["hub", "node"], "left"
    )
    reblocked = _assign_blocks(
        with_roots.withColumn("is_open", isnull("root")), settings
    )
    return initial_links.union(
        _join_tiles(reblocked.filter("n_open > 0"), col("n_open"), settings)
    )


def _assign_blocks(at_hubs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Hash each set to a ``block`` among its hub's ``n_blocks``. Sets with ``is_open`` use the first ``n_open``."""
    n_elements = col("n_shingles") + F.size("subsets") + F.size("postings")
    block_fraction = least(
        lit(1.0),
        greatest(lit(1 / settings.block_sets), n_elements / settings.block_elements),
    )
    n_open, n_resolved = (
        ceil(F.sum(block_fraction * expr(predicate).cast("int")))
        for predicate in ("is_open", "NOT is_open")
    )
    block_counts = at_hubs.groupBy("hub").agg(
        n_open.alias("n_open"), (n_open + n_resolved).alias("n_blocks")
    )
    non_default_counts = materialize(
        block_counts.filter("n_open != 1 OR n_blocks != 1")
    )
    with_counts = lookup_join(
        at_hubs, non_default_counts, "hub", spread_by="node", how="left"
    ).fillna(1, ["n_open", "n_blocks"])
    block_expr = "IF(is_open, pmod(xxhash64(node), n_open), n_open + pmod(xxhash64(node), n_blocks - n_open))"
    return with_counts.withColumn("block", expr(block_expr))


def _join_tiles(
    blocked: DataFrame, n_leading: Column, settings: JaccardSettings
) -> DataFrame:
    """Join each of a hub's first ``n_leading`` blocks with all of its blocks."""
    n_paired_blocks = when(col("block") < n_leading, col("n_blocks")).otherwise(
        n_leading
    )
    tiles = blocked.select(
        "*", components.explode_block_pairs(col("block"), n_paired_blocks)
    ).groupBy("hub", "tile")
    return tiles.applyInArrow(
        lambda tile: _join_tile(tile, settings.min_percent),
        components.LINK_SUMMARY_SCHEMA,
    )


def _join_tile(sets: pa.Table, min_percent: int) -> pa.Table:
    hub = sets["hub"][0].as_py()
    tile = sets["tile"][0].as_py()
    blocks = sets["block"].to_numpy()
    left, right = np.flatnonzero(blocks == tile["low"]), np.flatnonzero(
        blocks == tile["high"]
    )

    def count_overlaps(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return intersection_sizes(lists.take(left), lists.take(right))

    candidates = (count_overlaps(sets["subsets"]) > 0) | (
        count_overlaps(sets["postings"]) >= SUBSET_SIZE
    )
    if tile["low"] == tile["high"]:
        candidates = np.triu(candidates, 1)
    # To avoid double counting, verify each pair only in the smallest hub it shares.
    hubs, offsets = arrays.flatten_lists(sets["hubs"])
    candidates &= (
        count_overlaps(
            arrays.to_list_array(
                hubs[hubs < hub], arrays.lengths_to_offsets(hubs < hub)[offsets]
            )
        )
        == 0
    )

    left_mask = candidates.any(axis=1)
    right_mask = candidates.any(axis=0)
    left, right, candidates = (
        left[left_mask],
        right[right_mask],
        candidates[left_mask][:, right_mask],
    )
    sizes = sets["n_shingles"].to_numpy()
    overlaps = count_overlaps(sets["shingles"])
    is_similar = 100 * overlaps >= min_percent * (
        sizes[left, None] + sizes[right] - overlaps
    )
    rows, columns = np.nonzero(candidates & is_similar)
    accumulator = components.LinkAccumulator(sets)
    accumulator.add(left[rows], right[columns])
    return accumulator.table()
