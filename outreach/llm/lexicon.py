"""Distributed corpus vocabulary, with word ids assigned in descending order of frequency.

Words are identified and sharded by a 64-bit hash. Texts are processed in blocks, and each block
sends one entry per distinct word to its shard, regardless of the word's frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outreach.llm import parcels
from outreach.llm.arrays import offsets, concat_ranges, sort_order
from outreach.llm.documents import hash_words
from outreach.llm.parcels import PARCELS, serialize_columns, deserialize_columns
from outreach.llm.shard_files import ShardFiles
from outreach.llm.tasks import (
    Columns,
    Record,
    Stages,
    repartition_evenly,
    map_blocks,
    map_groups,
)
from outreach.operators.frames import union_all
from outreach.sinks.folder import Folder

# `sizes` serializes each text's token count and whether it is in the training set.
ENCODED_SCHEMA = "block long, doc_ids array<long>, sizes binary, tokens binary"

_END_TOKEN_HASH = 0
_BLOCKS_PER_TASK = 4


class WordCounts:
    """Word frequencies indexed by word id. The id after the last represents unknown words.

    Words with the same count have consecutive ids, so one entry per distinct count is enough.
    A corpus of N tokens has at most sqrt(2N) distinct counts.
    """

    def __init__(self, words_by_count: list[tuple[int, int]]) -> None:
        self.words_by_count = sorted(map(tuple, words_by_count), reverse=True)
        counts, n_words = np.array(self.words_by_count, np.int64).reshape(-1, 2).T
        self._first_ids = offsets(n_words)
        self._counts = np.append(counts, 0)
        self.tokens = int(counts @ n_words)
        self.words = int(n_words.sum())

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        return self._counts[np.searchsorted(self._first_ids, ids, side="right") - 1]

    def first_id(self, counts: np.ndarray) -> np.ndarray:
        return self._first_ids[np.searchsorted(-self._counts, -counts)]

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities for words with the given counts."""
        return (counts + 1) / (self.tokens + self.words + 1)


def store_blocks(docs: DataFrame, train_filter: Column, stages: Stages) -> DataFrame:
    """Tokenize documents and store them as blocks that extend ENCODED_SCHEMA.

    Tokens index the block-local vocabulary `words`, which holds hashes and training counts. An end
    token is appended to every text. Block ids start at 0 and have few gaps.
    """

    def tokenize(block: pa.RecordBatch) -> Iterator[Columns]:
        lengths, positions, hashes = hash_words(block["text"])
        tokens = np.insert(positions + 1, offsets(lengths)[1:], 0)
        hashes = np.concatenate([[_END_TOKEN_HASH], hashes])
        is_training = block["learn"].to_numpy(zero_copy_only=False)
        counts = np.bincount(
            tokens[np.repeat(is_training, lengths + 1)], minlength=len(hashes)
        )
        doc_ids = pa.ListArray.from_arrays([0, len(lengths)], block["doc_id"])
        sizes = serialize_columns(lengths + 1, is_training)
        yield doc_ids, [sizes], [serialize_columns(tokens)], [
            serialize_columns(hashes, counts)
        ], [len(hashes)]

    texts = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        train_filter.eqNullSafe(True).alias("learn"),
    )
    schema = (
        "doc_ids array<long>, sizes binary, tokens binary, words binary, n_words long"
    )
    tokenized = map_blocks(texts, tokenize, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks = stages.store(tokenized)
    # monotonically_increasing_id has the partition id in its upper bits and the row index in the
    # lower 33.
    partition_id = F.shiftright("block", 33)
    row_index = F.col("block") % 2**33
    n_partitions = blocks.agg(F.max(partition_id) + 1).first()[0] or 1
    return blocks.withColumn("block", row_index * n_partitions + partition_id)


def block_count(blocks: DataFrame) -> int:
    return blocks.agg(F.max("block") + 1).first()[0] or 1


def map_blocks_with_responses(
    blocks: DataFrame,
    n_blocks: int,
    responses: DataFrame,
    func: parcels.ShardFunction,
    schema: str,
) -> DataFrame:
    """Call `func` once per block, passing the block's row followed by its response parcels.

    Blocks are partitioned round-robin, with a few per task regardless of corpus size.
    """
    responses = responses.selectExpr(
        "bigint(shard) AS block", "parcel", "true AS is_answer"
    )
    combined = union_all([blocks, responses]).withColumn(
        "block", F.col("block").cast("int")
    )
    partitioned = repartition_evenly(
        combined, "block", parcels.shard_count(n_blocks, _BLOCKS_PER_TASK)
    )
    return map_groups(partitioned, ["block"], func, schema, ["is_answer"])


def end_token_id(files: ShardFiles) -> int:
    """Return the end token's id in a non-empty lexicon. Its hash always maps to shard 0."""
    vocab = files.open(0)
    return int(vocab["ids"][np.searchsorted(vocab["hashes"], _END_TOKEN_HASH)])


@dataclass(frozen=True)
class Lexicon:
    """Sharded files that map word hashes to ids. `filled` is the set of non-empty shards."""

    files: ShardFiles
    shards: int
    filled: frozenset[int]
    counts: WordCounts

    @classmethod
    def build(cls, blocks: DataFrame, files: ShardFiles, shard_entries: int) -> Lexicon:
        """Count the training words in the stored blocks and assign their ids."""
        spark = blocks.sparkSession
        n_shards = parcels.shard_count(
            blocks.agg(F.sum("n_words")).first()[0], shard_entries
        )
        with Stages(spark) as stages:
            count_files = ShardFiles(Folder(spark, stages.new_path()).uri)
            histogram = stages.store(_count_words(blocks, n_shards, count_files))
            counts = WordCounts(histogram.groupBy("count").sum("words").collect())
            nonempty_shards = _assign_word_ids(
                histogram, counts, count_files, files
            ).collect()
        return cls(
            files, n_shards, frozenset(row.shard for row in nonempty_shards), counts
        )

    def encode(self, blocks: DataFrame, stages: Stages) -> DataFrame:
        """Map the tokens of stored blocks to this lexicon's ids, returning ENCODED_SCHEMA rows."""
        files = self.files
        n_shards = self.shards
        nonempty_shards = self.filled
        unknown_id = self.counts.words
        n_blocks = block_count(blocks)

        def build_requests(batch: pa.RecordBatch) -> Iterator[Columns]:
            for row in batch.to_pylist():
                hashes, _ = deserialize_columns(row["words"])
                origin = np.full(len(hashes), row["block"]), np.arange(len(hashes))
                yield parcels.partition_entries(
                    n_shards, hashes % n_shards, hashes, *origin
                )

        def lookup_ids(shard: int, rows: Iterator[Record]) -> Iterator[Columns]:
            if shard not in nonempty_shards:
                return
            vocab = files.open(shard)
            for hashes, block_ids, positions in parcels.iter_entry_batches(rows):
                idx = np.searchsorted(vocab["hashes"][:-1], hashes)
                found = vocab["hashes"][idx] == hashes
                yield parcels.partition_entries(
                    n_blocks,
                    block_ids[found],
                    positions[found],
                    vocab["ids"][idx[found]],
                )

        def remap_tokens(block_id: int, rows: Iterator[Record]) -> Iterator[Columns]:
            block = next(rows)
            ids = np.full(block["n_words"], unknown_id)
            for positions, matched_ids in parcels.iter_entry_batches(rows):
                ids[positions] = matched_ids
            yield [block_id], [block["doc_ids"]], [block["sizes"]], [
                serialize_columns(ids[deserialize_columns(block["tokens"])[0]])
            ]

        requests = map_blocks(blocks.select("block", "words"), build_requests, PARCELS)
        responses = parcels.map_shard_slices(requests, n_shards, lookup_ids, PARCELS)
        responses = stages.store(parcels.route_to_shards(responses, n_blocks))
        return map_blocks_with_responses(
            blocks.drop("words"), n_blocks, responses, remap_tokens, ENCODED_SCHEMA
        )


def _count_words(
    blocks: DataFrame, n_shards: int, count_files: ShardFiles
) -> DataFrame:
    """Write each shard's word counts and return the number of words per (shard, count)."""

    def partition_counts(batch: pa.RecordBatch) -> Iterator[Columns]:
        for words in batch["words"].to_pylist():
            table = deserialize_columns(words)
            hashes, counts = table[:, table[1] > 0]
            yield parcels.partition_entries(n_shards, hashes % n_shards, hashes, counts)

    def aggregate_counts(shard: int, rows: Iterator[Record]) -> Iterator[Columns]:
        hashes, counts = parcels.reduce_parcels_by_key(rows, np.add)
        count_files.write(shard, {"hashes": hashes, "counts": counts})
        distinct_counts, n_words = np.unique(counts, return_counts=True)
        yield np.full(len(distinct_counts), shard), distinct_counts, n_words

    partial_counts = map_blocks(blocks.select("words"), partition_counts, PARCELS)
    return parcels.map_whole_shards(
        partial_counts, n_shards, aggregate_counts, "shard int, count long, words long"
    )


def _assign_word_ids(
    histogram: DataFrame,
    counts: WordCounts,
    count_files: ShardFiles,
    id_files: ShardFiles,
) -> DataFrame:
    """Write each shard's word ids. Words with the same count are ordered by shard."""

    def write_shard_ids(shard: int, rows: Iterator[Record]) -> Iterator[Columns]:
        distinct_counts, n_words, id_offsets = np.array(
            [(r["count"], r["words"], r["earlier"]) for r in rows]
        ).T
        shard_data = count_files.open(shard)
        ids = np.empty(n_words.sum(), np.min_scalar_type(counts.words))
        ids[sort_order(shard_data["counts"])] = concat_ranges(
            counts.first_id(distinct_counts) + id_offsets, n_words
        )
        id_files.write(shard, {"hashes": shard_data["hashes"], "ids": ids})
        yield [[shard]]

    running_total = F.sum("words").over(Window.partitionBy("count").orderBy("shard"))
    with_offsets = histogram.withColumn(
        "earlier", running_total - F.col("words")
    ).repartition("shard")
    return map_groups(with_offsets, ["shard"], write_shard_ids, "shard int", ["count"])
