"""Overlapping clustering of unit vectors, using a k-means tree fitted on the executors.

Each level splits every cell using centroids fitted on a bounded sample of it, and assigns each
vector to its nearest few cells. Tree depth scales with the data, so no task holds more than FAN_OUT
centroids, and centroids are never broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.llm.tasks import BLOCK_ROWS, Columns, Record, Stages, map_groups
from outreach.llm.tiles import NO_CLIQUE
from outreach.operators.frames import union_all

FAN_OUT = 256
SAMPLE_ROWS = 8192

_ITERATIONS = 8
_ROWS_PER_SLICE = 8192


def as_bytes(vector: np.ndarray) -> bytes:
    """Serialize a vector as a dtype code and its components, using float32 when lossless."""
    with np.errstate(over="ignore"):
        downcast = vector.astype(np.float32)
    lossless = downcast if (downcast == vector).all() else vector
    return lossless.dtype.char.encode() + lossless.tobytes()


def unit_vectors(rows: Iterable[Record]) -> np.ndarray:
    """Deserialize each row's `values` into an L2-normalized float64 vector."""
    buffers = (row["values"] for row in rows)
    vectors = np.stack(
        [np.frombuffer(v, chr(v[0]), offset=1) for v in buffers], dtype=np.float64
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assign_cells(
    points: DataFrame, threshold: float, overlap: int, cell_rows: int, stages: Stages
) -> DataFrame:
    """Add the `overlap` nearest `cells` and the `clique` to materialized (node, dims, values) rows.

    Vectors of different dimensions start in different cells. When many vectors lie within half the
    `threshold` angle of one centroid, every pair meets the threshold, so they form a clique.
    """
    n_cells = max(2, points.count() * overlap / cell_rows)
    depth = math.ceil(math.log(n_cells, FAN_OUT))
    assigned = points.withColumn("cells", F.array(F.col("dims").cast("long")))
    for level in range(depth):
        members = assigned.select("node", "values", F.explode("cells").alias("cell"))
        members = members.join(stages.lookup(members.groupBy("cell").count()), "cell")
        # Below the root, the cell counts already include the overlap.
        rows_per_leaf = cell_rows if level else cell_rows / overlap
        centroids = _fit_centres(
            members, rows_per_leaf, depth - level, threshold, cell_rows // 16
        )
        assignments = _nearest_cells(members, centroids, overlap, threshold)
        assigned = stages.store(points.join(assignments, "node"))
    return assigned


def _core_similarity(threshold: float) -> float:
    """Return the cosine of half the threshold angle, with a margin for rounding error."""
    return math.sqrt((1 + threshold) / 2) + 1e-9


def _fit_centres(
    members: DataFrame,
    rows_per_leaf: float,
    levels: int,
    threshold: float,
    dense_cutoff: int,
) -> DataFrame:
    """Fit each cell's centroids, flag the dense ones, and replicate the result per cell slice."""

    def fit_cell(cell: int, sampled_rows: Iterator[Record]) -> Iterator[Columns]:
        rows = list(sampled_rows)
        sample = unit_vectors(rows)
        cell_size = rows[0]["count"]
        n_clusters = min(
            FAN_OUT, math.ceil((cell_size / rows_per_leaf) ** (1 / levels))
        )
        centroids = _spherical_kmeans(sample, n_clusters, threshold)
        n_core = (sample @ centroids.T >= _core_similarity(threshold)).sum(axis=0)
        slices = list(range(math.ceil(cell_size / _ROWS_PER_SLICE)))
        yield [cell], [slices], [centroids.tobytes()], [
            n_core * cell_size > dense_cutoff * len(rows)
        ]

    hashed = members.withColumn("draw", F.xxhash64("node", "cell"))
    sample = hashed.filter(F.pmod("draw", "count") < SAMPLE_ROWS).repartition("cell")
    schema = "cell long, slice array<long>, centres binary, is_crowded array<boolean>"
    fitted = map_groups(sample, ["cell"], fit_cell, schema, ["draw"])
    return fitted.withColumn("slice", F.explode("slice"))


def _spherical_kmeans(
    sample: np.ndarray, n_clusters: int, threshold: float
) -> np.ndarray:
    """Run Lloyd's algorithm seeded with the first rows, merging near-duplicate centroids."""
    centroids = sample[:n_clusters]
    for _ in range(_ITERATIONS):
        centroids = centroids[
            ~np.tril(centroids @ centroids.T >= threshold, -1).any(axis=1)
        ]
        sums = np.zeros_like(centroids)
        np.add.at(sums, (sample @ centroids.T).argmax(axis=1), sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _nearest_cells(
    members: DataFrame, centroids_df: DataFrame, overlap: int, threshold: float
) -> DataFrame:
    """Return each node's nearest `cells` among its current cells' children, and its `clique`."""

    def assign_slice(key: tuple[int, int], rows: Iterator[Record]) -> Iterator[Columns]:
        centroid_row = next(rows)
        is_dense = np.array(centroid_row["is_crowded"])
        centroids = np.frombuffer(centroid_row["centres"]).reshape(len(is_dense), -1)
        for batch in batched(rows, BLOCK_ROWS):
            scores = unit_vectors(batch) @ centroids.T
            top_k = np.argsort(-scores, axis=1)[:, :overlap]
            nodes = np.repeat([row["node"] for row in batch], top_k.shape[1])
            scores = np.take_along_axis(scores, top_k, axis=1).ravel()
            top_k = top_k.ravel()
            cells = key[0] * FAN_OUT + top_k
            in_core = is_dense[top_k] & (scores >= _core_similarity(threshold))
            yield nodes, scores, cells, np.where(in_core, cells, NO_CLIQUE)

    salt = F.pmod(F.xxhash64("node"), F.ceil(F.col("count") / _ROWS_PER_SLICE))
    combined = union_all([centroids_df, members.withColumn("slice", salt)]).repartition(
        "cell", "slice"
    )
    schema = "node long, score double, cell long, clique long"
    candidates = map_groups(combined, ["cell", "slice"], assign_slice, schema, ["node"])
    ranked = F.sort_array(
        F.collect_list(F.struct("score", "cell", "clique")), asc=False
    )
    top_k = candidates.groupBy("node").agg(F.slice(ranked, 1, overlap).alias("best"))
    return top_k.select(
        "node", F.col("best.cell").alias("cells"), F.expr("best[0].clique clique")
    )
