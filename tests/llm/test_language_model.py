import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from outreach.llm import parcels, queries, queries_sql
from outreach.llm.elias_fano import EliasFano, PackedIntegers
from outreach.llm.language_model import LanguageModel, score_corpus
from outreach.llm.ngram_trie import Smoothing
from outreach.llm.shard_files import ShardFiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    lower_words,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support.compare import assert_same_table, rows

END_TOKEN = " "
HIGH_PRECISION_SMOOTHING = Smoothing(steps=10**7)


class ReferenceModel:
    """Dictionary-based reference implementation of the smoothed trigram model."""

    def __init__(self, texts, smoothing):
        self.smoothing, self.seen = smoothing, Counter()
        for text in texts:
            tokens = [END_TOKEN, *lower_words(text), END_TOKEN]
            for end in range(2, len(tokens) + 1):
                self.seen.update(
                    {tuple(tokens[max(0, end - n) : end]) for n in (1, 2, 3)}
                )
        self.words = {
            ngram[0]: count for ngram, count in self.seen.items() if len(ngram) == 1
        }
        self.total = sum(self.words.values())

    def probability(self, context, word):
        if not context:
            return (self.seen[word,] + 1) / (self.total + len(self.words) + 1)
        expected_count = self.total * math.prod(
            self.seen[w,] / self.total for w in context
        )
        weight = self.smoothing.prior + self.smoothing.caution * expected_count
        lower_order_prob = self.probability(context[1:], word)
        return (self.seen[*context, word] + weight * lower_order_prob) / (
            self.seen[context] + weight
        )

    def score(self, text):
        tokens = (END_TOKEN, *lower_words(text), END_TOKEN)
        transitions = (
            (tokens[max(0, i - 2) : i], tokens[i]) for i in range(1, len(tokens))
        )
        return sum(
            math.log10(self.probability(*transition)) for transition in transitions
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**40), min_size=1),
    st.integers(0, 2**50),
)
def test_elias_fano_lookups_match_sorted_array(gaps, random_target):
    values = np.cumsum(gaps)
    sequence = EliasFano(EliasFano.encode(values))
    targets = np.array([0, random_target, *values, *(values + 1)])
    positions, is_equal = sequence.successor(targets)
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()
    packed = PackedIntegers(PackedIntegers.encode(-np.array(gaps)))
    assert (-packed[np.arange(len(gaps))]).tolist() == gaps


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(1).integers(2**27, size=2**17))
    assert EliasFano.encode(values).nbytes * 8 / len(values) < 12.1


@pytest.mark.parametrize("shard_entries", [150, 10**6], ids=["many shards", "one"])
def test_scores_match_reference_model_regardless_of_sharding(
    spark, shard_entries, monkeypatch
):
    monkeypatch.setattr(parcels, "FAN_OUT", 2)
    train_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200),
        generate_text(1, 200),
        generate_text(2),
        "a b " * 300,
        "x a b y a b z",
    ]
    held_out_texts = [
        *EDGE_CASE_TEXTS,
        replace_words(generate_text(1, 200), 1, 40),
        generate_text(3),
        "b a b a x a b",
        "a",
        "x a",
    ]
    docs_df = with_clashing_columns(documents(spark, train_texts + held_out_texts))
    scored_df = score_corpus(
        docs_df,
        F.col("doc_id") < len(train_texts),
        HIGH_PRECISION_SMOOTHING,
        shard_entries,
    )
    reference_model = ReferenceModel(train_texts, HIGH_PRECISION_SMOOTHING)
    expected = [reference_model.score(text) for text in train_texts + held_out_texts]
    assert [row.score for row in scored_df.sort("doc_id").collect()] == pytest.approx(
        expected
    )
    for context in [(END_TOKEN,), (END_TOKEN, "one"), ("a", "b"), ("never", "seen")]:
        next_word_probs = (
            reference_model.probability(context, word)
            for word in [*reference_model.words, "unknown"]
        )
        assert sum(next_word_probs) == pytest.approx(1)


def test_saved_model_scores_null_duplicate_and_very_long_rows(spark, output):
    train_texts = [generate_text(seed) for seed in range(5)]
    LanguageModel.train(documents(spark, train_texts), output, shard_entries=100)
    with pytest.raises(FileExistsError):
        LanguageModel.train(documents(spark, train_texts), output)

    input_rows = [
        (None, None),
        (1, generate_text(1)),
        (1, generate_text(1)),
        (2, " ".join(train_texts * 500)),
    ]
    scored_df = LanguageModel.load(spark, output).score(documents(spark, input_rows))
    reference_model = ReferenceModel(train_texts, Smoothing())
    for (doc_id, text), row in zip(
        input_rows, scored_df.sort("doc_id").collect(), strict=True
    ):
        assert (row.doc_id, row.n_tokens) == (doc_id, len(lower_words(text)) + 1)
        assert (
            abs(row.score - reference_model.score(text))
            <= row.n_tokens / Smoothing().steps
        )


def test_task_retry_after_shard_write_is_idempotent(spark, monkeypatch):
    original_write = ShardFiles.write

    def write_then_fail_first_attempt(files, shard, arrays):
        original_write(files, shard, arrays)
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    monkeypatch.setattr(ShardFiles, "write", write_then_fail_first_attempt)
    texts = [generate_text(seed) for seed in range(4)]
    scored_df = score_corpus(
        documents(spark, texts),
        F.lit(True),
        HIGH_PRECISION_SMOOTHING,
        shard_entries=200,
    )
    expected = list(map(ReferenceModel(texts, HIGH_PRECISION_SMOOTHING).score, texts))
    assert [row.score for row in scored_df.sort("doc_id").collect()] == pytest.approx(
        expected
    )


def test_empty_input_and_empty_training_set(spark):
    assert score_corpus(documents(spark, []), F.lit(True)).isEmpty()
    scored_df = score_corpus(documents(spark, ["a b"]), F.lit(None).cast("boolean"))
    assert rows(scored_df) == [(0, False, 3, 0, 0.0, 0.0, 0)]


def test_query_matches_reference_sql_and_outperforms_unigram_baseline_on_held_out_texts(
    spark, corpus, corpus_dir
):
    result = queries.language_model_scores(spark, corpus_dir).toArrow()
    held_out = [
        zlib.crc32(str(i).encode()) % 7 == 2 for i in corpus["doc_id"].to_pylist()
    ]
    corpus_with_split = corpus.append_column("held_out", [held_out])
    expected = run_duckdb_query(queries_sql.UNIGRAM_SCORES, documents=corpus_with_split)
    assert_same_table(result.drop_columns("score"), expected)
    totals = result.filter(result["held_out"]).to_pandas().sum()
    assert totals.base_score < totals.score < 0
