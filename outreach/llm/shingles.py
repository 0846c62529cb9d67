"""Word shingling and prefix filtering, so that similar texts always share a candidate cell.

With shingles ordered by ascending document frequency, two sets with Jaccard similarity t share one
of their first (1 - t) n + 1 shingles (Chaudhuri et al., 2006). Most texts have that many unshared
shingles and get no cell. The rest are assigned to the cell of the first text containing each prefix
shingle, so duplicates of a text are grouped in a few cells and common passages create no cells.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outreach.llm import parcels
from outreach.llm.arrays import (
    hash_rows,
    offsets,
    repeat_over_runs,
    slice_indices,
    concat_ranges,
    run_starts,
    sort_order,
)
from outreach.llm.documents import hash_words
from outreach.llm.parcels import PARCELS
from outreach.llm.shard_files import ShardFiles
from outreach.llm.tasks import BLOCK_ROWS, Columns, Record, Stages, map_blocks
from outreach.sinks.folder import Folder

# A shingle hash and its text's index in the block are packed into one 64-bit integer.
_HASH_BITS = 64 - (BLOCK_ROWS - 1).bit_length()
# 32 bits identify a shingle within a shard. A rare collision only inflates document frequencies.
_KEY_SHIFT = _HASH_BITS - 32


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle count of each text in a block, and the hashes grouped by text."""
    lengths, positions, hashes = hash_words(texts)
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, width), 0)
    starts = offsets(padded_lengths)[:-1]
    total = padded_lengths.sum()
    words = np.zeros(total + width, np.int64)
    words[concat_ranges(starts, lengths)] = hashes[positions]
    n_windows = np.maximum(padded_lengths - width + 1, 0)
    shingles = hash_rows(*(words[k : k + total] for k in range(width)))[
        concat_ranges(starts, n_windows)
    ]
    packed = (
        slice_indices(n_windows) << _HASH_BITS | shingles >> (63 - _HASH_BITS)
    ).view(np.uint64)
    packed.sort()
    packed = packed[run_starts(packed)]
    sizes = np.bincount((packed >> _HASH_BITS).view(np.int64), minlength=len(lengths))
    return sizes, packed.view(np.int64) & ((1 << _HASH_BITS) - 1)


def candidate_cells(
    texts: DataFrame, width: int, percent: int, n_shards: int, stages: Stages
) -> DataFrame:
    """Return (node, size, cells, rarest) for each materialized (node, text) row that has words.

    `size` is the text's shingle count, and `rarest` is the document frequency of its rarest
    shingle. Among identical texts, only the smallest node is guaranteed to be counted and returned.
    """
    files = ShardFiles(Folder(texts.sparkSession, stages.new_path()).uri)
    counted = stages.store(_count_document_frequencies(texts, width, n_shards, files))

    def look_up_frequencies(shard: int, rows: Iterator[Record]) -> Iterator[Columns]:
        shared_shingles = files.open(shard)
        return (
            _build_frequency_responses(shared_shingles, n_shards, *batch)
            for batch in parcels.iter_entry_batches(rows)
        )

    def assign_cells(shard: int, rows: Iterator[Record]) -> Iterator[Columns]:
        entries = np.concatenate(list(parcels.iter_entry_batches(rows)), axis=1)
        yield _prefix_cells(*entries, percent)

    resolved = counted.filter("answered").drop("answered")
    pending = counted.filter("NOT answered").drop("answered")
    responses = resolved.union(
        parcels.map_shard_slices(pending, n_shards, look_up_frequencies, PARCELS)
    )
    schema = "node long, size long, cells array<long>, rarest long"
    return parcels.map_whole_shards(responses, n_shards, assign_cells, schema)


def _count_document_frequencies(
    texts: DataFrame, width: int, n_shards: int, files: ShardFiles
) -> DataFrame:
    """Write each shared shingle to `files` with its document frequency and smallest node.

    A shingle's first occurrence in each block sends the block's count to the shingle's shard and
    is resolved there (`answered`). The other occurrences would skew that shard if the shingle is
    frequent, so they are partitioned by node and returned as pending lookups against `files`.
    """

    def partition_shingles(block: pa.RecordBatch) -> Iterator[Columns]:
        distinct = (
            pa.table(block)
            .group_by("text", use_threads=False)
            .aggregate([("node", "min")])
        )
        sizes, shingles = shingle_sets(distinct["text"].combine_chunks(), width)
        nodes = np.repeat(distinct["node_min"].to_numpy(), sizes)
        keys = (shingles % n_shards) << 32 | shingles >> _KEY_SHIFT
        counts = _counts_at_first_occurrence(keys)
        # Store the set size only on each text's first shingle.
        set_sizes = np.zeros(len(keys), np.int32)
        set_sizes[offsets(sizes)[:-1][sizes > 0]] = sizes[sizes > 0]
        target_shards = np.where(counts > 0, shingles, hash_rows(nodes)) % n_shards
        yield parcels.partition_entries(
            n_shards, target_shards, keys, counts, nodes, set_sizes
        )

    def aggregate_shard(shard: int, rows: Iterator[Record]) -> Iterator[Columns]:
        shard_rows = list(rows)
        shared_shingles = _find_shared_shingles(shard_rows)
        files.write(shard, shared_shingles)
        for keys, counts, nodes, set_sizes in parcels.iter_entry_batches(shard_rows):
            is_local, is_pending = counts > 0, counts == 0
            responses = _build_frequency_responses(
                shared_shingles,
                n_shards,
                keys[is_local],
                nodes[is_local],
                set_sizes[is_local],
            )
            yield *responses, np.full(len(responses[0]), True)
            pending = keys[is_pending], nodes[is_pending], set_sizes[is_pending]
            requests = parcels.partition_entries(
                n_shards, keys[is_pending] >> 32, *pending
            )
            yield *requests, np.full(len(requests[0]), False)

    partitioned = map_blocks(texts, partition_shingles, PARCELS)
    return parcels.map_whole_shards(
        partitioned, n_shards, aggregate_shard, f"{PARCELS}, answered boolean"
    )


def _counts_at_first_occurrence(values: np.ndarray) -> np.ndarray:
    """Return each value's count at its first occurrence, and zero elsewhere."""
    order = sort_order(values)
    starts = run_starts(values[order])
    counts = np.zeros(len(values), np.int32)
    counts[order[starts]] = np.diff(starts, append=len(values))
    return counts


def _find_shared_shingles(rows: list[Record]) -> dict[str, np.ndarray]:
    """Return the shingles that occur in more than one text.

    `places` holds the sorted keys, `holders` the document frequencies, `first` the smallest nodes.
    """
    keys, doc_freqs, min_nodes = parcels.reduce_parcels_by_key(
        rows, np.add, np.minimum, width=3
    )
    arrays = {"places": keys, "holders": doc_freqs, "first": min_nodes}
    # Append a sentinel larger than any key to keep binary search results in bounds.
    return {name: np.append(a[doc_freqs > 1], 1 << 62) for name, a in arrays.items()}


def _build_frequency_responses(
    shared_shingles: Mapping[str, np.ndarray],
    n_shards: int,
    keys: np.ndarray,
    nodes: np.ndarray,
    set_sizes: np.ndarray,
) -> Columns:
    """Return each text's set size and shared shingle frequencies, partitioned by node."""
    order = sort_order(keys)
    indices = np.empty_like(order)
    indices[order] = np.searchsorted(shared_shingles["places"], keys[order])
    doc_freqs = np.where(
        shared_shingles["places"][indices] == keys,
        shared_shingles["holders"][indices],
        1,
    )
    selected = np.flatnonzero((doc_freqs > 1) | (set_sizes > 0))
    columns = (
        nodes[selected],
        doc_freqs[selected],
        shared_shingles["first"][indices[selected]],
        set_sizes[selected],
    )
    return parcels.partition_entries(
        n_shards, hash_rows(nodes[selected]) % n_shards, *columns
    )


def _prefix_cells(
    nodes: np.ndarray,
    doc_freqs: np.ndarray,
    cells: np.ndarray,
    set_sizes: np.ndarray,
    percent: int,
) -> Columns:
    """Return the cells of each text's prefix shingles, given one entry per shared shingle."""
    columns = [nodes, doc_freqs, cells, (doc_freqs > 1).astype(np.int64), set_sizes]
    nodes, doc_freqs, cells, n_shared, set_sizes = parcels.reduce_by_key(
        columns, np.add, np.add
    )
    starts = run_starts(nodes)
    sizes = np.add.reduceat(set_sizes, starts)
    total_shared = np.add.reduceat(n_shared, starts)
    # The prefix ends once too few shingles remain to reach the similarity threshold.
    remaining = (
        repeat_over_runs(offsets(total_shared)[1:], starts, len(nodes))
        - offsets(n_shared)[:-1]
    )
    in_prefix = (n_shared > 0) & (
        100 * remaining >= percent * repeat_over_runs(sizes, starts, len(nodes))
    )
    cell_offsets = offsets(np.add.reduceat(in_prefix, starts))
    min_doc_freqs = np.where(total_shared == sizes, doc_freqs[starts], 1)
    return (
        nodes[starts],
        sizes,
        pa.ListArray.from_arrays(cell_offsets, cells[in_prefix]),
        min_doc_freqs,
    )
