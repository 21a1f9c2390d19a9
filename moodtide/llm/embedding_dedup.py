"""Find near-duplicate embeddings using one HNSW graph per shard.

1. Identical vectors are deduplicated into items, which are hash-partitioned into shards of bounded size.
2. Each shard builds its graph and tunes its beam width on probe queries at the similarity threshold.
3. Every shard queries every shard. A sample of the queries is checked against brute-force search, and the
   beam width is increased again until they meet the recall target.
4. Candidate pairs are verified in double precision, aggregated per task, and merged into connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    forall,
    greatest,
    lit,
    pmod,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from moodtide.llm import arrays, components
from moodtide.llm.frames import materialize
from moodtide.llm.hnsw import BATCH_SIZE, DEGREE, LINKS_PER_STEP, Graph
from moodtide.operators.joins import lookup_join
from moodtide.session import get_shuffle_partitions

N_PROBES = 256

# Tolerance for single-precision cosine similarities, which are only used to find candidates.
COSINE_TOLERANCE = 1e-4

_INDEX_SCHEMA = "node long, copies long, vector array<double>, place {}, position long, links array<int>, beam long"

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class GraphSettings:
    """Search settings. Two vectors are linked if their cosine similarity is at least ``min_cosine``.

    At least ``min_shards`` shards are used, or more to keep each near ``shard_size`` vectors. Recall is measured on
    one in ``audit_every`` queries. The beam width doubles from ``first_beam`` while recall is below ``min_recall``;
    above ``widest_beam`` the graph no longer saves work, so the shard falls back to an exact scan.
    """

    min_cosine: float = 0.9
    min_recall: float = 0.95
    audit_every: int = 20
    first_beam: int = 32
    widest_beam: int = 256
    min_shards: int = 4
    shard_size: int = 32_768


def embedding_components(
    embeddings: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each (``vec_id``, ``embedding``) row.

    ``n_links`` counts the other rows found at or above the threshold, including exact duplicates.
    ``component_id`` is the smallest id in the connected component, and rows with that id are kept. Vectors that
    are null, empty or zero, or contain a null or non-finite value, are never linked. Vectors of
    different dimensions are never linked to each other.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    digest = when(
        is_finite & exists(vector, lambda value: value != 0),
        unhex(sha2(to_json(vector), 256)),
    )
    hashed_df = materialize(
        embeddings.select("vec_id", digest.alias("digest"), "embedding")
    )
    valid_df = hashed_df.filter("digest IS NOT NULL").withColumn("vector", vector)
    items = components.deduplicate_by_digest(valid_df, "vec_id", "vector")

    item_components = components.compute_item_components(
        items, _search_index(materialize(_build_index(items, settings)), settings)
    )
    labelled = components.with_components(
        hashed_df.drop("embedding"), item_components, "vec_id"
    )
    is_representative = col("vec_id").eqNullSafe(col("component_id"))
    return labelled.select(
        "vec_id", "n_links", "component_id", is_representative.alias("kept")
    )


def _build_index(items: DataFrame, settings: GraphSettings) -> DataFrame:
    """Index the items, adding each one's shard assignment (``place``), graph ``position`` and neighbour ``links``."""
    vectors = items.select(
        "node", "copies", "digest", "vector", size("vector").alias("n_dimensions")
    )
    n_shards = greatest(
        lit(settings.min_shards), ceil(count("*") / settings.shard_size)
    )
    shard_counts = materialize(
        vectors.groupBy("n_dimensions").agg(n_shards.alias("n_shards"))
    )
    shard_key = struct(
        "n_dimensions", "n_shards", pmod(xxhash64("digest"), "n_shards").alias("shard")
    )
    sharded = lookup_join(
        vectors, shard_counts, "n_dimensions", spread_by="node"
    ).withColumn("place", shard_key)
    schema = _INDEX_SCHEMA.format(sharded.schema["place"].dataType.simpleString())
    return _repartition_and_group(sharded, "place").applyInArrow(
        lambda table: _build_shard(table, settings), schema
    )


def _search_index(index: DataFrame, settings: GraphSettings) -> DataFrame:
    tile = components.explode_block_pairs(col("place.shard"), col("place.n_shards"))
    tiles = _repartition_and_group(
        index.select("*", "place.n_dimensions", tile), "n_dimensions", "tile"
    )
    return tiles.applyInArrow(
        lambda table: _search_tile(table, settings), components.LINK_SUMMARY_SCHEMA
    )


def _repartition_and_group(df: DataFrame, *keys: str):
    """Group by ``keys``. Groups are small but compute-heavy, so Spark must not coalesce their partitions by size."""
    return df.repartition(4 * get_shuffle_partitions(df.sparkSession), *keys).groupBy(
        *keys
    )


class _Shard:
    """A table's vectors, scaled by powers of two so that squaring them neither overflows nor underflows."""

    def __init__(self, table: pa.Table):
        values = arrays.flatten_lists(table["vector"])[0].reshape(len(table), -1)
        self.exact = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1))[1][:, None])
        self.norms = np.linalg.norm(self.exact, axis=1)
        self.units = (self.exact / self.norms[:, None]).astype(np.float32)


def _build_shard(table: pa.Table, settings: GraphSettings) -> pa.Table:
    table = table.sort_by("digest")
    graph = Graph.build(_Shard(table).units)
    node_order = np.argsort(
        np.concatenate([np.arange(len(layer)) for layer in graph.layers]), kind="stable"
    )
    n_layers = sum(np.arange(len(table)) < len(layer) for layer in graph.layers)
    links = arrays.to_list_array(
        np.vstack(graph.layers)[node_order].ravel(),
        DEGREE * arrays.lengths_to_offsets(n_layers),
    )
    beam = _estimate_beam_width(graph, settings)
    index_columns = {
        "position": np.arange(len(table)),
        "links": links,
        "beam": np.full(len(table), beam),
    }
    return pa.table(
        {name: table[name] for name in ("node", "copies", "vector", "place")}
        | index_columns
    )


def _load_graph(table: pa.Table, unit_vectors: np.ndarray) -> Graph:
    """Rebuild a graph from the ``links`` column, which lists each node's neighbours from its highest layer down."""
    values, offsets = arrays.flatten_lists(table["links"])
    links = values.reshape(-1, DEGREE)
    ends = offsets[1:] // DEGREE
    n_layers = np.diff(offsets) // DEGREE
    return Graph(
        unit_vectors,
        [links[ends[n_layers >= level] - level] for level in range(n_layers[0], 0, -1)],
    )


def _estimate_beam_width(graph: Graph, settings: GraphSettings) -> int:
    """Estimate the beam width from worst-case queries: indexed vectors rotated to the similarity threshold."""
    rng = np.random.default_rng(0)
    targets = graph.vectors[rng.integers(len(graph.vectors), size=N_PROBES)]
    orthogonal = rng.standard_normal(targets.shape, np.float32)
    orthogonal -= targets * np.einsum("ij,ij->i", orthogonal, targets)[:, None]
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), COSINE_TOLERANCE
    )
    probes = (
        settings.min_cosine * targets + (1 - settings.min_cosine**2) ** 0.5 * orthogonal
    )
    return _tune_beam_width(
        graph, probes, np.full(N_PROBES, -1), settings.first_beam, settings
    )


def _tune_beam_width(
    graph: Graph,
    queries: np.ndarray,
    query_nodes: np.ndarray,
    beam: int,
    settings: GraphSettings,
) -> int:
    """Double ``beam`` until both overall and mean per-query recall reach ``min_recall``, or it exceeds ``widest_beam``."""

    def count_links(width: int) -> np.ndarray:
        counts = np.zeros(len(queries))
        for rows, nodes in _find_candidate_pairs(graph, queries, width, settings):
            cosines = np.einsum("ij,ij->i", queries[rows], graph.vectors[nodes])
            np.add.at(
                counts,
                rows[
                    (cosines >= settings.min_cosine - COSINE_TOLERANCE / 2)
                    & (nodes != query_nodes[rows])
                ],
                1,
            )
        return counts

    expected = count_links(settings.widest_beam + 1)
    has_links = expected > 0
    while has_links.any() and beam <= settings.widest_beam:
        retrieved = count_links(beam)[has_links]
        if (
            min(
                retrieved.sum() / expected.sum(),
                np.mean(retrieved / expected[has_links]),
            )
            >= settings.min_recall
        ):
            break
        beam *= 2
    return beam


def _find_candidate_pairs(
    graph: Graph, queries: np.ndarray, beam: int, settings: GraphSettings
) -> Pairs:
    if beam <= settings.widest_beam:
        yield from graph.within(queries, settings.min_cosine, beam)
        return
    for start in range(0, len(queries), BATCH_SIZE):
        pair_ids = np.flatnonzero(
            queries[start : start + BATCH_SIZE] @ graph.vectors.T
            >= settings.min_cosine - COSINE_TOLERANCE
        )
        for offset in range(0, len(pair_ids), LINKS_PER_STEP):
            rows, nodes = np.divmod(
                pair_ids[offset : offset + LINKS_PER_STEP], len(graph.vectors)
            )
            yield start + rows, nodes


def _search_tile(table: pa.Table, settings: GraphSettings) -> pa.Table:
    """Search a tile's two shards against each other, or its single shard against itself, and summarise the links."""
    tile = table["tile"][0].as_py()
    table = table.append_column("shard", pc.struct_field(table["place"], "shard"))
    table = table.sort_by([("shard", "ascending"), ("position", "ascending")])
    low, high = (
        np.flatnonzero(table["shard"].to_numpy() == tile[side])
        for side in ("low", "high")
    )
    accumulator = components.LinkAccumulator(table)
    vectors = _Shard(table)
    if not len(low) or not len(high):
        return accumulator.table()

    # A bitmap with one bit per pair deduplicates links that are found in both directions.
    seen = np.zeros((len(low) * len(high) + 7) // 8, np.uint8)
    for query_rows, index_rows in [(low, high), (high, low)][
        : 1 + (tile["low"] != tile["high"])
    ]:
        graph = _load_graph(
            table.select(["links"]).take(index_rows), vectors.units[index_rows]
        )
        queries = vectors.units[query_rows]
        sample = slice(None, None, settings.audit_every)
        beam = table["beam"][index_rows[0]].as_py()
        beam = _tune_beam_width(
            graph, queries[sample], query_rows[sample] - index_rows[0], beam, settings
        )
        for query_indices, nodes in _find_candidate_pairs(
            graph, queries, beam, settings
        ):
            left, right = np.sort(
                [query_rows[query_indices], index_rows[nodes]], axis=0
            )
            pair_ids = np.unique((left * len(high) + right - high[0])[left != right])
            pair_ids = pair_ids[seen[pair_ids >> 3] >> (pair_ids & 7) & 1 == 0]
            np.bitwise_or.at(
                seen, pair_ids >> 3, (1 << (pair_ids & 7)).astype(np.uint8)
            )

            left = pair_ids // len(high)
            right = high[pair_ids % len(high)]
            dot_products = np.einsum(
                "ij,ij->i", vectors.exact[left], vectors.exact[right]
            )
            is_link = (
                dot_products / (vectors.norms[left] * vectors.norms[right])
                >= settings.min_cosine
            )
            accumulator.add(left[is_link], right[is_link])
    return accumulator.table()
