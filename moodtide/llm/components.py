"""Compute connected components over deduplicated items from per-task link summaries, without a full edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
    when,
)

from moodtide.llm.frames import materialize
from moodtide.operators.joins import lookup_join

LINK_SUMMARY_SCHEMA = "node long, root long, n_links long"


def deduplicate_by_digest(df: DataFrame, id_col: str, *content_cols: str) -> DataFrame:
    """Return one ``node`` per ``digest`` with its row count (``copies``), ``first_id`` and any one row's content."""
    grouped = df.groupBy("digest").agg(
        count("*").alias("copies"),
        F.min(id_col).alias("first_id"),
        *(first(name).alias(name) for name in content_cols),
    )
    return materialize(grouped.withColumn("node", monotonically_increasing_id()))


def explode_block_pairs(block: Column, n_blocks: Column) -> Column:
    """Explode a row into one row per ``tile`` (unordered pair of blocks) that includes its block."""

    def make_tile(other_block: Column) -> Column:
        return struct(
            least(block, other_block).alias("low"),
            greatest(block, other_block).alias("high"),
        )

    return explode(transform(sequence(lit(0), n_blocks - 1), make_tile)).alias("tile")


class LinkAccumulator:
    """Summarises a task's links as per-node counts and a union-find forest, giving one row per linked node."""

    def __init__(self, items: pa.Table):
        self.nodes = items["node"].to_numpy()
        self.copies = items["copies"].to_numpy()
        self.roots = np.arange(len(items))
        self.n_links = np.zeros(len(items), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between row indices of ``items``. Each link must be added only once."""
        np.add.at(self.n_links, left, self.copies[right])
        np.add.at(self.n_links, right, self.copies[left])
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents

    def table(self) -> pa.Table:
        min_nodes = self.nodes.copy()
        np.minimum.at(min_nodes, self.roots, self.nodes)
        summary = pa.table(
            {"node": self.nodes, "root": min_nodes[self.roots], "n_links": self.n_links}
        )
        return summary.filter(self.n_links > 0)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no row of their own.

    Alternates large-star and small-star steps (Kiveris et al., SoCC 2014), which halve long paths.
    """
    pointers = _build_parent_pointers(edges, "node", "root")
    while not _is_star_forest(pointers):
        min_grandparents = pointers.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("lowest")
        )
        large_star = lookup_join(
            pointers, min_grandparents, "root", spread_by="node", how="left"
        )
        pointers = _build_parent_pointers(
            large_star, "node", coalesce("lowest", "root")
        )

        min_parents = pointers.groupBy("node").agg(F.min("root").alias("lowest"))
        small_star = lookup_join(pointers, min_parents, "node", spread_by="root")
        child = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
        pointers = _build_parent_pointers(small_star, child, "lowest")
    return pointers


def compute_item_components(items: DataFrame, link_summaries: DataFrame) -> DataFrame:
    """Return ``root``, ``component_id`` and per-copy ``n_links`` for each ``digest`` with a duplicate or a link."""
    link_summaries = materialize(link_summaries)
    node_records = (
        items.select(
            "node",
            "digest",
            "first_id",
            (col("copies") - 1).alias("n_links"),
            col("node").alias("root"),
        )
        .unionByName(link_summaries.drop("root"), allowMissingColumns=True)
        .unionByName(connected_components(link_summaries), allowMissingColumns=True)
    )
    min_aggs = (F.min(name).alias(name) for name in ("digest", "first_id", "root"))
    linked = materialize(
        node_records.groupBy("node")
        .agg(*min_aggs, F.sum("n_links").alias("n_links"))
        .filter("n_links > 0")
    )
    component_ids = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = lookup_join(linked, component_ids, "root", spread_by="node")
    return materialize(labelled.select("digest", "root", "component_id", "n_links"))


def with_components(
    df: DataFrame, item_components: DataFrame, id_col: str
) -> DataFrame:
    """Join the output of :func:`compute_item_components` on ``digest``. A row without links is its own component."""
    return lookup_join(
        df, item_components, "digest", spread_by=id_col, how="left"
    ).withColumns(
        {
            "component_id": coalesce("component_id", id_col),
            "n_links": coalesce("n_links", lit(0)),
        }
    )


def _build_parent_pointers(
    edges: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    directed_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return materialize(directed_edges.filter("node != root").distinct())


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return True if no node has multiple parents or is both a child and a parent."""
    endpoints = pointers.select("node").union(pointers.select("root").distinct())
    return endpoints.groupBy("node").count().filter("count > 1").isEmpty()
