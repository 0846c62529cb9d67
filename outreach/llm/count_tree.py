"""An R-tree over count vectors for pruning set similarity candidates (Zhang et al., 2020).

Tokens are hashed into buckets, and each set is represented by its vector of per-bucket counts. The
sum of two vectors' element-wise minima is an upper bound on the sets' intersection size. The bound
also holds against the upper corner of a bounding box.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from outreach.llm.arrays import offsets, slice_indices, concat_ranges

FAN_OUT = 16

_MIN_GROUPS = 16


def is_similar(shared: np.ndarray, size_sum: np.ndarray, percent: float) -> np.ndarray:
    """Check for Jaccard similarity >= `percent`, given the intersection and summed set sizes."""
    return 100 * shared >= percent * (size_sum - shared)


def count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a count vector per set of hashes, with one bucket per two tokens of an average set."""
    sizes = np.array([len(tokens) for tokens in sets])
    num_buckets = max(_MIN_GROUPS, int(sizes.mean()) // 2)
    flat_indices = (
        slice_indices(sizes) * num_buckets + np.concatenate(sets) % num_buckets
    )
    counts = np.bincount(flat_indices, minlength=len(sets) * num_buckets)
    return counts.astype(np.min_scalar_type(counts.max())).reshape(
        len(sets), num_buckets
    )


class CountTree:
    """A packed R-tree. Each bounding box stores its upper corner and its minimum set size."""

    def __init__(self, points: np.ndarray) -> None:
        sizes = points.sum(axis=1, dtype=np.int64)
        self._order = _packing_order(points, sizes, np.arange(len(points)))
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[0][1]) > FAN_OUT:
            corners, min_sizes = self._levels[0]
            box_starts = np.arange(0, len(min_sizes), FAN_OUT)
            parents = np.maximum.reduceat(corners, box_starts), np.minimum.reduceat(
                min_sizes, box_starts
            )
            self._levels.insert(0, parents)

    def search(self, query: np.ndarray, percent: float) -> np.ndarray:
        """Return indices of sets possibly `percent` similar to `query`, with no false negatives."""
        query_size = query.sum(dtype=np.int64)
        boxes = np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            boxes = (boxes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            boxes = boxes[boxes < len(min_sizes)]
            max_overlap = np.minimum(corners[boxes], query).sum(axis=1, dtype=np.int64)
            boxes = boxes[
                is_similar(
                    max_overlap,
                    query_size + np.maximum(min_sizes[boxes], max_overlap),
                    percent,
                )
            ]
        return self._order[boxes]


class SetTable:
    """Token sets stored for computing exact intersection sizes between one set and many others."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(tokens) for tokens in sets])
        self._starts = offsets(self.sizes)
        distinct_tokens, self._tokens = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._marks = np.zeros(len(distinct_tokens), bool)

    def shared(self, query: int, candidates: np.ndarray) -> np.ndarray:
        query_tokens = self._tokens[self._starts[query] : self._starts[query + 1]]
        sizes = self.sizes[candidates]
        if not len(query_tokens) or not len(candidates):
            return np.zeros_like(sizes)
        self._marks[query_tokens] = True
        is_shared = self._marks[
            self._tokens[concat_ranges(self._starts[candidates], sizes)]
        ]
        self._marks[query_tokens] = False
        return np.diff(offsets(is_shared)[offsets(sizes)])


def _packing_order(
    points: np.ndarray, sizes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Recursively bisect `indices` by the dimension, or the set size, with the widest range."""
    if len(indices) <= FAN_OUT:
        return indices
    axis_values = points[indices, np.ptp(points[indices], axis=0).argmax()]
    indices = indices[
        np.argsort(max(sizes[indices], axis_values, key=np.ptp), kind="stable")
    ]
    halves = np.split(indices, [1 << (len(indices) - 1).bit_length() - 1])
    return np.concatenate([_packing_order(points, sizes, half) for half in halves])
