"""Near-duplicate detection for embeddings, using range search on a robust-pruned graph.

Identical vectors are deduplicated, and the rest are assigned to overlapping clusters (cells). A
graph is built per cluster, and each vector's neighbour lists are merged. Every vector is then
queried in its clusters, starting from their medoids, and candidates are verified in double
precision. Finally, a 5% sample is compared with all other vectors to estimate recall.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.llm.arrays import offsets, slice_indices
from outreach.llm.components import (
    LINK_SUMMARY_SCHEMA,
    assign_duplicate_groups,
    summarize_links,
)
from outreach.llm.proximity_graph import (
    graph_from_edges,
    build_graph,
    range_search,
    similarities,
)
from outreach.llm.tasks import Columns, Record, Stages, map_blocks, map_groups
from outreach.llm.tiles import (
    TILE_KEY,
    replicate_to_tiles,
    plan_cell_splits,
    with_lanes,
)
from outreach.llm.vector_cells import as_bytes, assign_cells, unit_vectors

# The search also traverses vectors slightly below the threshold, as they may lead to more matches.
_SEARCH_SLACK = 0.03
_LEAST_OVERLAP = 3
_AUDIT_EVERY = 20
_QUERIES_PER_CHUNK = 256
# Neighbour count upper bounds for stratifying recall, so large groups cannot mask missed pairs.
_GROUP_SIZES = (4, 64)


class RecallError(RuntimeError):
    """Raised when audited recall is still below the minimum after the widest search."""


@dataclass(frozen=True)
class IndexConfig:
    """Configuration for the index and its recall audit.

    Each vector is assigned to `overlap` clusters of about `cell_rows` vectors. The default is
    three, plus one for each doubling of the table beyond eight times `cell_rows`. A vector has at
    most `degree` edges per cluster, and `beam` is the search beam width. The audit samples 5% of
    the vectors, with a minimum of about `audit_rows`. If recall is below `min_recall`, the search
    is retried with overlap and beam doubled, at most `widenings` times.
    """

    cell_rows: int = 1024
    overlap: int | None = None
    degree: int = 32
    beam: int = 12
    audit_rows: int = 1024
    min_recall: float = 0.9
    widenings: int = 2

    def overlap_for(self, size: int) -> int:
        """Return clusters per vector for `size` vectors. More clusters split more close pairs."""
        doublings = math.ceil(math.log2(max(1, size / self.cell_rows)))
        return self.overlap or max(_LEAST_OVERLAP, doublings)


DEFAULT_INDEX = IndexConfig()


def find_embedding_groups(
    vectors: DataFrame, threshold: float = 0.95, index: IndexConfig = DEFAULT_INDEX
) -> DataFrame:
    """Return vec_id, n_links, component_id, kept and audited `recall` per (vec_id, embedding) row.

    Rows are linked if their cosine similarity is at least `threshold`, with no false positives.
    component_id is the smallest vec_id in the connected component, and `kept` marks rows with that
    id. Vectors that are null, empty or zero, or contain a null or non-finite element, are never
    linked, nor are vectors of different lengths. Duplicate rows count as ordinary copies, and null
    ids are skipped when choosing component_id. Other columns are ignored.

    The search is approximate. `recall` is the minimum audited recall across small, medium and large
    groups. It is null (unknown) if no audited vector is linked to a non-identical vector.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    with Stages(spark) as stages:
        points = stages.store(_deduplicate_vectors(rows))
        ground_truth = _exact_links(
            _audit_sample(points, index.audit_rows), points, threshold, stages
        )
        index = replace(index, overlap=index.overlap_for(points.count()))
        for _ in range(index.widenings + 1):
            groups = _link_points(points.drop("audited"), threshold, index)
            recall = _estimate_recall(groups, ground_truth)
            if recall is None or recall >= index.min_recall:
                break
            index = replace(index, overlap=2 * index.overlap, beam=2 * index.beam)
        else:
            raise RecallError(
                f"the search found only {recall:.1%} of the audited links"
            )
    component_id = F.coalesce("component_id", "vec_id")
    return (
        rows.select("vec_id", _vector_digest())
        .join(groups, "digest", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            F.lit(recall).cast("double").alias("recall"),
        )
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of the vector, or null if the vector is invalid."""
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = is_finite & F.exists("vector", lambda x: x != 0)
    digest = F.array(*(F.xxhash64(F.lit(seed), "vector") for seed in (1, 2)))
    return F.when(is_valid, digest).alias("digest")


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return one row per distinct valid vector, with its `copies` count and serialized `values`."""

    def serialize_vectors(batch: pa.RecordBatch) -> Iterator[Columns]:
        vectors = batch["vector"].to_numpy(zero_copy_only=False)
        dims = list(map(len, vectors))
        values = list(map(as_bytes, vectors))
        yield batch["digest"], batch["first_id"], batch["copies"], batch[
            "audited"
        ], dims, values

    is_audited = (F.col("vec_id") % _AUDIT_EVERY).eqNullSafe(0)
    distinct_vectors = (
        df.select("*", _vector_digest())
        .dropna(subset="digest")
        .groupBy("digest", "vector")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.bool_or(is_audited).alias("audited"),
        )
    )
    schema = "digest array<long>, first_id long, copies long, audited boolean, dims int, values binary"
    points = map_blocks(distinct_vectors, serialize_vectors, schema)
    return points.withColumn("node", F.monotonically_increasing_id())


def _link_points(points: DataFrame, threshold: float, index: IndexConfig) -> DataFrame:
    """Compute and materialize n_links and component_id for each point."""

    def explode_cells(df: DataFrame) -> DataFrame:
        return df.drop("digest", "first_id", "dims").withColumn(
            "cell", F.explode("cells")
        )

    with Stages(points.sparkSession) as stages:
        assignments = assign_cells(
            points, threshold, index.overlap, index.cell_rows, stages
        )
        layouts = plan_cell_splits(
            explode_cells(assignments), F.lit(1), 2 * index.cell_rows, stages
        )
        graph = _merge_lane_graphs(
            with_lanes(explode_cells(assignments), layouts), index.degree
        )
        members = _with_neighbours(explode_cells(assignments.join(graph, "node")))
        tiles = replicate_to_tiles(with_lanes(members, layouts))
        nodes = points.select("node", "digest", "first_id", "copies")
        groups = assign_duplicate_groups(
            nodes, assignments, _search(tiles, threshold, index.beam), stages
        )
        return Stages(points.sparkSession).store(groups)


def _merge_lane_graphs(members: DataFrame, degree: int) -> DataFrame:
    """Build a graph per lane and collect each node's `_edges_by_cell` maps into `edges`."""

    def build_lane_graph(
        lane_key: tuple, members: Iterator[Record]
    ) -> Iterator[Columns]:
        rows = list(members)
        nodes = np.array([row["node"] for row in rows])
        graph = build_graph(unit_vectors(rows).astype(np.float32), degree)
        yield nodes, _edges_by_cell(nodes, [row["cells"] for row in rows], graph)

    key_cols = ["cell", "lane"]
    lanes = members.select(*key_cols, "node", "values", "cells").repartition(*key_cols)
    edges = map_groups(
        lanes,
        key_cols,
        build_lane_graph,
        "node long, edges map<long, array<long>>",
        ["node"],
    )
    return edges.groupBy("node").agg(F.collect_list("edges").alias("edges"))


def _edges_by_cell(
    nodes: np.ndarray, cells: list[list[int]], graph: np.ndarray
) -> pa.MapArray:
    """For each node, map each of its cells to the neighbours that also belong to that cell."""
    cell_counts = [len(node_cells) for node_cells in cells]
    sources = slice_indices(cell_counts)
    source_cells = np.concatenate(cells)
    targets = graph[sources]
    edge_mask = np.zeros(targets.shape, bool)
    for nth_cell in zip_longest(*cells, fillvalue=-1):
        edge_mask |= np.array(nth_cell)[targets] == source_cells[:, None]
    edge_mask &= targets != sources[:, None]
    neighbours = pa.ListArray.from_arrays(
        offsets(edge_mask.sum(axis=1)), nodes[targets[edge_mask]]
    )
    return pa.MapArray.from_arrays(offsets(cell_counts), source_cells, neighbours)


def _with_neighbours(members: DataFrame) -> DataFrame:
    """Merge `edges` into distinct `neighbours` in the row's `cell`. Search only follows these."""
    cell_edges = F.transform("edges", lambda edge_map: edge_map[F.col("cell")])
    return members.withColumn(
        "neighbours", F.array_distinct(F.flatten(cell_edges))
    ).drop("edges")


def _search(tiles: DataFrame, threshold: float, beam: int) -> DataFrame:
    """Return LINK_SUMMARY_SCHEMA rows per tile, counting a pair only in its first shared cell."""

    def search_tile(tile_key: tuple, members: Iterator[Record]) -> Iterator[Columns]:
        (cell, host_lane, guest_lane), rows = tile_key, list(members)
        num_hosts = sum(not row["is_guest"] for row in rows)
        if not num_hosts:
            return
        query_offset = 0 if host_lane == guest_lane else num_hosts
        nodes, copies = np.array([(row["node"], row["copies"]) for row in rows]).T
        vectors = unit_vectors(rows)
        vectors_f32 = vectors.astype(np.float32)
        graph = _local_graph(nodes[:num_hosts], rows[:num_hosts])
        is_candidate = np.zeros((len(rows), num_hosts), bool)
        queries = vectors_f32[num_hosts:] if query_offset else None
        min_similarity = threshold - _SEARCH_SLACK
        for query, node in range_search(
            vectors_f32[:num_hosts], graph, queries, min_similarity, beam
        ):
            query = query + query_offset
            is_candidate[np.maximum(query, node), np.minimum(query, node)] = (
                query != node
            )
        for positions in _rows_by_earlier_cell(rows, cell):
            is_candidate[np.ix_(positions, positions[positions < num_hosts])] = False
        src, dst = np.nonzero(is_candidate)
        is_link = similarities(vectors, src, vectors, dst) >= threshold
        yield summarize_links(nodes, copies, src[is_link], dst[is_link])

    return map_groups(
        tiles, TILE_KEY, search_tile, LINK_SUMMARY_SCHEMA, ["is_guest", "node"]
    )


def _local_graph(nodes: np.ndarray, rows: list[Record]) -> np.ndarray:
    """Return the merged graph restricted to the sorted `nodes`, indexed by position."""
    targets = np.array(
        [target for row in rows for target in row["neighbours"]], np.int64
    )
    sources = slice_indices([len(row["neighbours"]) for row in rows])
    positions = np.searchsorted(nodes[:-1], targets)
    is_local = nodes[positions] == targets
    return graph_from_edges(len(nodes), sources[is_local], positions[is_local])


def _rows_by_earlier_cell(rows: list[Record], cell: int) -> list[np.ndarray]:
    """Return the row positions for each cell before `cell` that contains at least two of `rows`."""
    positions_by_cell = defaultdict(list)
    for position, row in enumerate(rows):
        for cell_id in row["cells"]:
            positions_by_cell[cell_id].append(position)
    return [
        np.array(group)
        for cell_id, group in positions_by_cell.items()
        if cell_id < cell and len(group) > 1
    ]


def _audit_sample(points: DataFrame, min_rows: int) -> DataFrame:
    """Sample the points of every twentieth id, adding hash-sampled points if there are too few."""
    num_points, num_audited = points.agg(F.count("*"), F.count_if("audited")).first()
    shortfall = max(min_rows, num_points // _AUDIT_EVERY) - num_audited
    is_sampled = (
        F.pmod(F.xxhash64("values"), F.lit(max(1, num_points - num_audited)))
        < shortfall
    )
    return points.filter(F.col("audited") | is_sampled)


def _exact_links(
    sample: DataFrame, points: DataFrame, threshold: float, stages: Stages
) -> DataFrame:
    """Count matching nodes (`partners`) and rows (`links`) per linked sample node by brute force.

    Every sample block is compared with every block of points, directly from materialized tables.
    """

    def pack_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for dims in batch["dims"].unique().to_pylist():
            block = batch.filter(batch["dims"].to_numpy() == dims).drop_columns(
                ["dims"]
            )
            yield [dims], pa.ListArray.from_arrays(
                [0, len(block)], block.to_struct_array()
            )

    def store_blocks(df: DataFrame, col_name: str) -> DataFrame:
        schema = f"dims int, {col_name} array<struct<node: long, copies: long, values: binary>>"
        projected = df.select("dims", "node", "copies", "values")
        return stages.store(map_blocks(projected, pack_batch, schema))

    def compare_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
        for pair in batch.to_pylist():
            nodes, copies = np.array(
                [(row["node"], row["copies"]) for row in pair["others"]]
            ).T
            candidates = unit_vectors(pair["others"])
            for queries in batched(pair["queries"], _QUERIES_PER_CHUNK):
                query_nodes = np.array([row["node"] for row in queries])
                is_link = (unit_vectors(queries) @ candidates.T >= threshold) & (
                    query_nodes[:, None] != nodes
                )
                has_links = is_link.any(axis=1)
                yield query_nodes[has_links], is_link[has_links].sum(axis=1), is_link[
                    has_links
                ] @ copies

    query_blocks = store_blocks(sample.hint("rebalance"), "queries").hint(
        "shuffle_replicate_nl"
    )
    block_pairs = store_blocks(points, "others").join(query_blocks, "dims")
    partial_counts = map_blocks(
        block_pairs, compare_blocks, "node long, partners long, links long"
    )
    totals = (F.sum(col_name).alias(col_name) for col_name in ("partners", "links"))
    return stages.store(partial_counts.groupBy("node").agg(*totals))


def _estimate_recall(groups: DataFrame, ground_truth: DataFrame) -> float | None:
    """Estimate mean recall per audited vector, counting only links to non-identical vectors.

    Return the minimum across the group size strata, or None if the audit found no links.
    """
    node_recall = (F.col("n_links") - F.col("copies") + 1) / F.col("links")
    strata = groups.join(ground_truth, "node").groupBy(
        *(F.col("partners") > n for n in _GROUP_SIZES)
    )
    return (
        strata.agg(F.avg(node_recall).alias("recall")).agg(F.min("recall")).first()[0]
    )
