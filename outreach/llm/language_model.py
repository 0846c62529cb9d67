"""Score documents with an unpruned trigram language model.

The model is fully distributed. Trigrams are sharded by their last two words, each shard is a
memory-mapped Elias-Fano trie in a shared folder, and Spark shuffles the queries to the shards.

Each text is tokenized into words, with ASCII letters lowercased, followed by one end token. A null
or empty text yields only the end token. Rows are treated independently in training and scoring,
even if their ids are null or duplicated. A model trained on no data scores every text 0. Other
columns are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.llm import parcels
from outreach.llm.arrays import (
    hash_rows,
    offsets,
    slice_indices,
    run_starts,
    sort_order,
)
from outreach.llm.lexicon import (
    Lexicon,
    WordCounts,
    block_count,
    end_token_id,
    map_blocks_with_responses,
    store_blocks,
)
from outreach.llm.ngram_trie import Smoothing, Trie, build_trie, unseen_pair_score_terms
from outreach.llm.parcels import (
    PARCELS,
    SHARD_ENTRIES,
    serialize_columns,
    deserialize_columns,
)
from outreach.llm.shard_files import ShardFiles
from outreach.llm.tasks import BLOCK_ROWS, Columns, Record, Stages, map_blocks
from outreach.operators.frames import create_literal_df
from outreach.sinks.folder import Folder

DEFAULT_SMOOTHING = Smoothing()

_SCORES_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A lexicon and its sharded trigram tries. `filled` holds the ids of the non-empty shards."""

    lexicon: Lexicon
    tries: ShardFiles
    shards: int
    filled: frozenset[int]
    smoothing: Smoothing

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        smoothing: Smoothing = DEFAULT_SMOOTHING,
        shard_entries: int = SHARD_ENTRIES,
    ) -> LanguageModel:
        """Train on all of `docs` and save to a new folder that every executor can access."""
        spark = docs.sparkSession
        if Folder(spark, folder).names():
            raise FileExistsError(f"{folder} is not empty")
        with Stages(spark) as stages:
            model, _ = _train_model(
                docs, F.lit(True), folder, stages, smoothing, shard_entries
            )
        manifest = {
            "lexicon": [model.lexicon.shards, sorted(model.lexicon.filled)],
            "tries": [model.shards, sorted(model.filled)],
            "words_by_count": model.lexicon.counts.words_by_count,
            "smoothing": asdict(smoothing),
        }
        create_literal_df(spark, [[json.dumps(manifest)]], "value string").write.text(
            f"{folder}/model"
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        manifest = json.loads(spark.read.text(f"{folder}/model").first().value)

        def get_shard_info(name: str) -> tuple[ShardFiles, int, frozenset[int]]:
            n_shards, nonempty_shards = manifest[name]
            return _files(spark, folder, name), n_shards, frozenset(nonempty_shards)

        lexicon = Lexicon(
            *get_shard_info("lexicon"), WordCounts(manifest["words_by_count"])
        )
        return cls(
            lexicon, *get_shard_info("tries"), Smoothing(**manifest["smoothing"])
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, n_known, train_tokens and the log10 probability `score` per row.

        `unigram_score` is the log10 probability under the add-one unigram model used for backoff.
        """
        with Stages(docs.sparkSession) as stages:
            with Stages(docs.sparkSession) as tokenize_stages:
                blocks = store_blocks(docs, F.lit(False), tokenize_stages)
                encoded = stages.store(self.lexicon.encode(blocks, tokenize_stages))
            return _score_encoded(self, encoded).drop("learned")


def score_corpus(
    docs: DataFrame,
    train_filter: Column,
    smoothing: Smoothing = DEFAULT_SMOOTHING,
    shard_entries: int = SHARD_ENTRIES,
) -> DataFrame:
    """Train on the rows matching `train_filter` and score all rows, reading the texts only once.

    Returns the columns of `LanguageModel.score`, plus a `learned` flag that marks training rows.
    """
    with Stages(docs.sparkSession) as stages:
        folder = stages.new_path()
        return _score_encoded(
            *_train_model(docs, train_filter, folder, stages, smoothing, shard_entries)
        )


def _files(spark: SparkSession, folder: str, name: str) -> ShardFiles:
    return ShardFiles(Folder(spark, f"{folder}/{name}").uri)


def _train_model(
    docs: DataFrame,
    train_filter: Column,
    folder: str,
    stages: Stages,
    smoothing: Smoothing,
    shard_entries: int,
) -> tuple[LanguageModel, DataFrame]:
    """Train a model on the rows matching `train_filter`.

    Returns the model and all rows encoded as word ids, materialized in `stages`.
    """
    spark = docs.sparkSession
    with Stages(spark) as tokenize_stages:
        blocks = store_blocks(docs, train_filter, tokenize_stages)
        lexicon = Lexicon.build(blocks, _files(spark, folder, "lexicon"), shard_entries)
        encoded = stages.store(lexicon.encode(blocks, tokenize_stages))
    tries = _files(spark, folder, "tries")
    lexicon_files = lexicon.files
    word_counts = lexicon.counts
    n_shards = parcels.shard_count(word_counts.tokens, shard_entries)

    def count_trigrams(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row in batch.to_pylist():
            (lengths, is_train), (tokens,) = deserialize_columns(
                row["sizes"]
            ), deserialize_columns(row["tokens"])
            if is_train.any():
                train_tokens = tokens[np.repeat(is_train > 0, lengths)]
                trigrams = _build_trigrams(train_tokens, lengths[is_train > 0])
                entries = parcels.reduce_by_key(
                    [*trigrams, np.ones_like(train_tokens)], np.add
                )
                yield parcels.partition_entries(
                    n_shards, hash_rows(*entries[:2]) % n_shards, *entries
                )

    def build_shard(shard: int, rows: Iterator[Record]) -> Iterator[Columns]:
        *trigrams, counts = parcels.reduce_parcels_by_key(rows, np.add)
        tries.write(
            shard,
            build_trie(
                trigrams, counts, word_counts, end_token_id(lexicon_files), smoothing
            ),
        )
        yield [[shard]]

    partial_counts = map_blocks(
        encoded.select("sizes", "tokens"), count_trigrams, PARCELS
    )
    shard_ids = stages.store(
        parcels.map_whole_shards(partial_counts, n_shards, build_shard, "shard int")
    )
    nonempty_shards = frozenset(row.shard for row in shard_ids.collect())
    return LanguageModel(lexicon, tries, n_shards, nonempty_shards, smoothing), encoded


def _score_encoded(model: LanguageModel, encoded: DataFrame) -> DataFrame:
    """Shuffle each block's trigrams to their shards and sum the returned score terms per text."""
    word_counts = model.lexicon.counts
    steps = model.smoothing.steps
    n_blocks = block_count(encoded)

    def compute_doc_stats(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row in batch.to_pylist():
            (lengths, is_train), (tokens,) = deserialize_columns(
                row["sizes"]
            ), deserialize_columns(row["tokens"])
            starts = offsets(lengths)[:-1]
            counts = word_counts[tokens]
            sizes = serialize_columns(
                lengths, is_train, np.add.reduceat(counts > 0, starts)
            )
            unigram_scores = np.add.reduceat(
                np.log10(word_counts.probability(counts)), starts
            )
            yield [row["block"]], [row["doc_ids"]], [sizes], [unigram_scores]

    def sum_scores(block: int, rows: Iterator[Record]) -> Iterator[Columns]:
        stats = next(rows)
        lengths, is_train, n_known = deserialize_columns(stats["sizes"])
        score = (
            sum(
                np.bincount(*entries, len(lengths))
                for entries in parcels.iter_entry_batches(rows)
            )
            / steps
        )
        yield stats["doc_ids"], is_train > 0, lengths, n_known, stats[
            "unigram_scores"
        ], score

    schema = (
        "block long, doc_ids array<long>, sizes binary, unigram_scores array<double>"
    )
    doc_stats = map_blocks(encoded, compute_doc_stats, schema)
    terms = _compute_score_terms(model, encoded, n_blocks)
    scores = map_blocks_with_responses(
        doc_stats, n_blocks, terms, sum_scores, _SCORES_SCHEMA
    )
    train_tokens = F.lit(word_counts.tokens).cast("long")
    return Stages(encoded.sparkSession).store(
        scores.withColumn("train_tokens", train_tokens)
    )


def _compute_score_terms(
    model: LanguageModel, encoded: DataFrame, n_blocks: int
) -> DataFrame:
    """Return PARCELS rows for each block, with quantised terms that sum to each text's score."""
    tries = model.tries
    n_shards = model.shards
    nonempty_shards = model.filled
    smoothing = model.smoothing
    word_counts = model.lexicon.counts

    def build_requests(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row in batch.to_pylist():
            lengths = deserialize_columns(row["sizes"])[0]
            trigrams = _build_trigrams(deserialize_columns(row["tokens"])[0], lengths)
            text_ids = row["block"] * BLOCK_ROWS + slice_indices(lengths)
            yield parcels.partition_entries(
                n_shards, hash_rows(*trigrams[:2]) % n_shards, *trigrams, text_ids
            )

    def look_up_terms(shard: int, rows: Iterator[Record]) -> Iterator[Columns]:
        trie = Trie(tries.open(shard)) if shard in nonempty_shards else None
        for *trigrams, text_ids in parcels.iter_entry_batches(rows):
            order = sort_order(*trigrams[:2])
            tokens, prev_tokens, _ = trigrams = [column[order] for column in trigrams]
            terms = np.zeros_like(tokens)
            is_unseen = np.ones(len(tokens), bool)
            if trie:
                found, values = trie.charges(trigrams)
                terms[order[found]], is_unseen[found] = values, False
            unseen = np.flatnonzero(is_unseen)
            terms[order[unseen]] = unseen_pair_score_terms(
                tokens[unseen], prev_tokens[unseen], word_counts, smoothing
            )
            starts = run_starts(text_ids)
            block_and_row = np.divmod(text_ids[starts], BLOCK_ROWS)
            yield parcels.partition_entries(
                n_blocks, *block_and_row, np.add.reduceat(terms, starts)
            )

    requests = map_blocks(encoded.drop("doc_ids"), build_requests, PARCELS)
    return parcels.route_to_shards(
        parcels.map_shard_slices(requests, n_shards, look_up_terms, PARCELS), n_blocks
    )


def _build_trigrams(tokens: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return the tokens at lags 0, 1 and 2. Each text is left-padded with two end tokens."""
    lag1 = np.roll(tokens, 1)
    lag2 = np.roll(tokens, 2)
    lag2[offsets(lengths)[:-1]] = tokens[-1]
    return [tokens, lag1, lag2]
