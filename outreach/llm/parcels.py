"""Shuffle one entry per corpus word as compressed integer columns instead of Spark rows.

Shuffling a Spark row costs about forty bytes and a microsecond. A parcel is a serialized batch of
all entries from one block of texts for one shard, at about five bytes per entry. Spark shuffles
each parcel as a single row.

On a very large corpus, parcels would be tiny if every block wrote to every shard. Each block
therefore emits at most FAN_OUT parcels, each covering a range of shards, and intermediate shuffles
merge them and split the ranges further. Two intermediate shuffles are enough for 10^14 entries.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outreach.llm.arrays import run_starts, sort_order
from outreach.llm.tasks import Columns, Record, repartition_evenly, map_groups

PARCELS = "shard int, parcel binary"
SHARD_ENTRIES = 1_000_000
FAN_OUT = 512

ShardFunction = Callable[[int, Iterator[Record]], Iterable[Columns]]

_HEADER = "<BQ"
_BUNDLE_ENTRIES = 400_000


def shard_count(n_entries: int | None, shard_entries: int) -> int:
    return max(1, math.ceil((n_entries or 0) / shard_entries))


def serialize_columns(*columns: np.ndarray) -> bytes:
    """Serialize equal-length integer columns, split into byte planes for better compression."""
    table = np.stack(columns, dtype="<i8", casting="unsafe")
    plane_mask = np.bitwise_or.reduce(table, axis=1).view(np.uint8).reshape(-1, 8) > 0
    body = pa.compress(_byte_planes(table)[plane_mask].tobytes(), "zstd", asbytes=True)
    return struct.pack(_HEADER, *table.shape) + np.packbits(plane_mask).tobytes() + body


def deserialize_columns(parcel: bytes) -> np.ndarray:
    """Deserialize a parcel into an array of shape (columns, entries)."""
    width, length = struct.unpack_from(_HEADER, parcel)
    header_size = struct.calcsize(_HEADER)
    plane_mask = (
        np.unpackbits(np.frombuffer(parcel, np.uint8, width, header_size)).reshape(
            -1, 8
        )
        > 0
    )
    table = np.zeros((width, length), "<i8")
    if plane_mask.any():
        body = pa.decompress(
            parcel[header_size + width :],
            plane_mask.sum() * length,
            "zstd",
            asbytes=True,
        )
        _byte_planes(table)[plane_mask] = np.frombuffer(body, np.uint8).reshape(
            -1, length
        )
    return table


def partition_entries(
    n_shards: int, shard_ids: np.ndarray, *columns: np.ndarray
) -> Columns:
    """Partition entries by target shard range into PARCELS rows for the first shuffle."""
    return _partition_by_span(_initial_shard_span(n_shards), shard_ids, *columns)


def route_to_shards(parcels: DataFrame, n_shards: int) -> DataFrame:
    """Split the shard ranges from `partition_entries` until each parcel targets a single shard."""

    def split_range(span: int, _: int, rows: Iterator[Record]) -> Iterator[Columns]:
        return (_partition_by_span(span, *table) for table in iter_entry_batches(rows))

    span = _initial_shard_span(n_shards)
    while span := span // FAN_OUT:
        parcels = _map_slices(parcels, partial(split_range, span), PARCELS)
    return parcels


def iter_entry_batches(rows: Iterable[Record]) -> Iterator[np.ndarray]:
    """Deserialize a stream of parcels and yield their concatenated columns in bounded batches."""
    tables, n_entries = [], 0
    for row in rows:
        tables.append(deserialize_columns(row["parcel"]))
        n_entries += tables[-1].shape[1]
        if n_entries >= _BUNDLE_ENTRIES:
            batch = np.concatenate(tables, axis=1)
            tables = []
            n_entries = 0
            yield batch
    if tables:
        yield np.concatenate(tables, axis=1)


def reduce_by_key(
    columns: Sequence[np.ndarray], *reducers: np.ufunc
) -> list[np.ndarray]:
    """Sort and group by the leading key columns, applying one reducer per trailing value column."""
    keys, values = columns[: -len(reducers)], columns[-len(reducers) :]
    order = sort_order(*keys)
    keys = [key[order] for key in keys]
    starts = run_starts(*keys)
    reduced = [
        f.reduceat(value[order], starts)
        for f, value in zip(reducers, values, strict=True)
    ]
    return [key[starts] for key in keys] + reduced


def reduce_parcels_by_key(
    rows: Iterable[Record], *reducers: np.ufunc, width: int | None = None
) -> list[np.ndarray]:
    """Apply `reduce_by_key` to a stream of parcels, in memory proportional to the distinct keys.

    If `width` is given, only the first `width` columns are used.
    """
    tables, merge_threshold = [], 3 * _BUNDLE_ENTRIES

    def merge() -> list[np.ndarray]:
        combined = np.concatenate(tables, axis=1)
        tables.clear()
        return reduce_by_key(combined, *reducers)

    for table in iter_entry_batches(rows):
        if sum(buffered.shape[1] for buffered in tables) >= merge_threshold:
            tables.append(np.stack(merge()))
            merge_threshold = max(merge_threshold, 2 * tables[0].shape[1])
        tables.append(table[:width])
    return merge()


def map_whole_shards(
    parcels: DataFrame, n_shards: int, func: ShardFunction, schema: str
) -> DataFrame:
    """Call `func` once per shard with all its parcels. Callers should pre-aggregate hot keys."""
    return map_groups(
        repartition_evenly(route_to_shards(parcels, n_shards), "shard", n_shards),
        ["shard"],
        func,
        schema,
    )


def map_shard_slices(
    parcels: DataFrame, n_shards: int, func: ShardFunction, schema: str
) -> DataFrame:
    """Call `func` on each shard's parcels, splitting shards skewed by hot keys across tasks."""
    return _map_slices(route_to_shards(parcels, n_shards), func, schema)


def _map_slices(parcels: DataFrame, func: ShardFunction, schema: str) -> DataFrame:
    return map_groups(parcels.hint("rebalance", "shard"), ["shard"], func, schema)


def _initial_shard_span(n_shards: int) -> int:
    """Return the number of shards each parcel covers in the first shuffle."""
    span = 1
    while span * FAN_OUT < n_shards:
        span *= FAN_OUT
    return span


def _partition_by_span(span: int, targets: np.ndarray, *columns: np.ndarray) -> Columns:
    """Build one parcel per range of `span` shards, preserving entry order.

    Parcels that cover multiple shards also store each entry's target shard as their first column.
    """
    if span > 1:
        targets, columns = targets // span, (targets, *columns)
    order = sort_order(targets)
    starts = run_starts(targets[order])
    parts = (order[start:end] for start, end in pairwise([*starts, len(order)]))
    return targets[order[starts]], [
        serialize_columns(*(column[part] for column in columns)) for part in parts
    ]


def _byte_planes(table: np.ndarray) -> np.ndarray:
    return table.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1)
