"""Connected components over an edge table, used to assign duplicate groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.llm.tasks import Columns, Stages
from outreach.llm.tiles import NO_CLIQUE

LINK_SUMMARY_SCHEMA = "node long, links long, root long"


def summarize_links(
    nodes: np.ndarray, copies: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> Columns:
    """Aggregate a task's distinct index pairs into one LINK_SUMMARY_SCHEMA row per linked node.

    `links` is the total number of copies of a node's neighbours, and `root` is shared by all nodes
    that the pairs connect. This avoids shuffling the pairs themselves.
    """
    num_nodes = len(nodes)
    link_counts = np.bincount(src, copies[dst], num_nodes) + np.bincount(
        dst, copies[src], num_nodes
    )
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    linked = np.flatnonzero(link_counts)
    return nodes[linked], link_counts[linked].astype(np.int64), nodes[roots[linked]]


def connected_components(edges: DataFrame, stages: Stages) -> DataFrame:
    """Given (node, root) edges, return each node with its component's smallest node as `root`.

    The smallest node itself is omitted. Large-star and small-star steps alternate until every
    component is a star (Kiveris et al., 2014), which takes few iterations even for long chains.
    Each step is a per-node minimum and a join, so no task has to collect a node's neighbours.
    """
    spark = edges.sparkSession
    iteration_stages = Stages(spark)
    edges = iteration_stages.store(_orient_edges(edges))
    while not _is_star_forest(edges):
        with iteration_stages:
            min_roots = iteration_stages.lookup(
                _min_root_per_node(edges).withColumnRenamed("node", "root")
            )
            large_star = edges.join(min_roots, "root", "left")
            large_star = large_star.select(
                "node", F.coalesce("lowest", "root").alias("root")
            )
            small_star = large_star.join(
                iteration_stages.lookup(_min_root_per_node(large_star)), "node"
            ).select(
                F.explode(F.array("node", "root")).alias("node"),
                F.col("lowest").alias("root"),
            )
            iteration_stages = Stages(spark)
            edges = iteration_stages.store(_orient_edges(small_star))
    with iteration_stages:
        return stages.store(edges)


def assign_duplicate_groups(
    nodes: DataFrame, cliques: DataFrame, link_summaries: DataFrame, stages: Stages
) -> DataFrame:
    """Add n_links, root and component_id to nodes, each representing `copies` identical rows.

    Links come from `link_summaries` (LINK_SUMMARY_SCHEMA) and from `cliques` (node, clique), whose
    members are all linked to each other. component_id is the smallest `first_id` in the component.
    """
    members = cliques.filter(F.col("clique") != NO_CLIQUE).select("node", "clique")
    members = members.join(nodes.select("node", "copies"), "node")
    clique_totals = members.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    clique_links = members.join(stages.lookup(clique_totals), "clique").select(
        "node", (F.col("total") - F.col("copies")).alias("links"), "root"
    )
    all_links = stages.store(link_summaries.unionByName(clique_links))
    roots = connected_components(all_links, stages)
    node_summary = (
        all_links.drop("root")
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sum("links").alias("links"),
            F.coalesce(F.min("root"), "node").alias("root"),
        )
    )
    nodes_with_roots = stages.store(nodes.join(node_summary, "node", "left"))
    component_ids = (
        nodes_with_roots.dropna(subset="root")
        .groupBy("root")
        .agg(F.min("first_id").alias("name"))
    )
    # Unlinked nodes use their own id as the join key, since a shared null key would cause skew.
    nodes_with_roots = nodes_with_roots.withColumn("root", F.coalesce("root", "node"))
    return nodes_with_roots.join(stages.lookup(component_ids), "root", "left").select(
        *nodes.columns,
        "root",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("name", "first_id").alias("component_id"),
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    return edges.filter("node != root").select(*endpoints).distinct()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple outgoing edges, or both outgoing and incoming edges."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return not degrees.filter("points = 1 AND edges > 1").count()
