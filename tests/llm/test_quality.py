import random
from collections import Counter

import pytest

from outreach.llm import queries, queries_sql
from outreach.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from outreach.llm.quality import score_document_quality, filter_by_quality, text_signals
from tests.llm.support import (
    documents,
    generate_text,
    read_sample_table,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support.compare import assert_same_table, rows


def test_label_model_estimates_rule_accuracies_from_votes_alone():
    rng = random.Random(1)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]

    def simulate_votes(true_label):
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return tuple(ABSTAIN if rng.random() < 0.3 else vote for vote in votes)

    pattern_counts = Counter(
        simulate_votes(GOOD if rng.random() < 0.7 else BAD) for _ in range(20_000)
    )
    model = LabelModel.fit(pattern_counts, rules=5, belief_share=0)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert list(map(model.accuracy, range(5))) == pytest.approx(accuracies, abs=0.03)
    assert model.posterior([GOOD, ABSTAIN, ABSTAIN, BAD, BAD]) > 0.5


def test_text_signals_match_hand_computed_counts(spark):
    signals_df = text_signals(
        documents(spark, ["a b c #x\n\na b c\na b c\n \n \né<", "x x x x"])
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert rows(signals_df.select(*count_columns)) == [
        (4, 4, 0, 0, 4),
        (11, 13, 2, 1, 9),
    ]


def test_query_matches_reference_sql_and_labels(spark, corpus, corpus_dir, sample_dir):
    result = queries.quality_verdicts(spark, corpus_dir).toArrow()
    expected = run_duckdb_query(queries_sql.TEXT_COUNTS, documents=corpus)
    assert_same_table(result.drop_columns(["kept", "quality"]), expected)
    predictions = result.drop_columns("quality").to_pandas()
    assert not (predictions.kept & predictions.base_failed).any()
    labelled = predictions[~predictions.base_failed].merge(
        read_sample_table(sample_dir, "labels").to_pandas()
    )
    assert (labelled.kept == labelled.quality).mean() > 0.99


def test_keeps_clean_texts_in_clean_corpus_and_despite_negative_vote(spark):
    texts = [generate_text(seed, 50 + 3 * seed) for seed in range(200)]
    assert score_document_quality(documents(spark, texts)).filter("NOT kept").isEmpty()
    # Deliberately corrupted for the test.
    corrupted_texts = [text.upper().replace(" ", "### ") for text in texts[:40]]
    scored_df = score_document_quality(
        documents(
            spark, [f"{generate_text(0, 200)}\nYes\nYes\nYes", *texts, *corrupted_texts]
        )
    )
    first_row, *other_rows = scored_df.sort("doc_id").collect()
    assert BAD in first_row.votes and first_row.kept
    assert [row.kept for row in other_rows] == [True] * 200 + [False] * 40


def test_frequent_spam_does_not_mask_other_low_quality_texts(spark):
    texts = [generate_text(seed, 120) for seed in range(600)]
    # Deliberately corrupted for the test.
    spam_texts, symbol_texts = ["BUY!! NOW!!\n" * 60] * 330, [
        t.replace(" ", "### ") for t in texts[:30]
    ]
    scored_df = score_document_quality(
        documents(spark, texts + spam_texts + symbol_texts)
    )
    assert rows(scored_df.filter("kept").select("doc_id")) == [(i,) for i in range(600)]


def test_handles_edge_case_rows(spark):
    good_rows = [
        (None, generate_text(0)),
        (1, generate_text(1)),
        (1, generate_text(1)),
        (2, generate_text(2, 200_000)),
    ]
    bad_rows = [
        (None, None),
        (1, ""),
        (3, generate_text(3, 49)),
        (4, generate_text(4, 50_000) * 2),
    ]
    docs_df = with_clashing_columns(documents(spark, good_rows + bad_rows))
    filtered_df = filter_by_quality(docs_df)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and rows(filtered_df.select("doc_id", "text")) == good_rows
    )
    assert score_document_quality(documents(spark, [])).isEmpty()
