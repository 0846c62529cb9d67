from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from outreach.llm import queries
from outreach.llm.packing import (
    pack_best_fit,
    find_cheapest_packing,
    pack_documents,
    training_costs,
)
from tests.llm.support import documents, lower_words, with_clashing_columns
from tests.support.compare import rows

COSTS = {4: 5.0, 8: 9.0, 16: 17.0}


def test_best_fit_picks_tightest_bin_and_shrinks_last_sequence():
    assert pack_best_fit([11, 7, 7, 2], {16: 1.0}) == (
        [0, 1, 1, 1],
        [0, 0, 7, 14],
        [16, 16],
    )
    assert pack_best_fit([15, 15, 3], COSTS, shortest=16).capacities == [16, 16, 4]


def test_costs_determine_sequence_lengths():
    assert find_cheapest_packing([4] * 8, COSTS).capacities == [16, 16]
    assert (
        find_cheapest_packing([4] * 8, training_costs(COSTS, model_width=1)).capacities
        == [4] * 8
    )
    assert find_cheapest_packing(
        [5] * 6, training_costs(COSTS, model_width=10)
    ).capacities == [16, 16]


@settings(deadline=None)
@given(st.lists(st.integers(1, 16)))
def test_variable_length_packing_never_costs_more_than_fixed_length_best_fit(sizes):
    sizes = sorted(sizes, reverse=True)
    free_space = []
    for size in sizes:
        candidates = [space for space in free_space if space >= size]
        free_space.append(
            (free_space.pop(free_space.index(min(candidates))) if candidates else 16)
            - size
        )
    assert len(pack_best_fit(sizes, {16: 1.0}).capacities) == len(free_space)
    assert sum(
        map(COSTS.get, find_cheapest_packing(sizes, COSTS).capacities)
    ) <= 17 * len(free_space)


def test_query_packs_every_token_once_with_little_padding(spark, corpus, corpus_dir):
    chunks = queries.packed_sequences(spark, corpus_dir).toPandas()
    lengths = [len(lower_words(text)) + 1 for text in corpus["text"].to_pylist()]
    assert chunks.groupby("doc_id").n_tokens.sum().tolist() == lengths
    sequences = chunks.sort_values("offset").groupby("sequence_id")
    assert (
        sequences.n_tokens.cumsum().sort_index() == chunks.offset + chunks.n_tokens
    ).all()
    assert (chunks.offset + chunks.n_tokens <= chunks.capacity).all()
    assert sum(lengths) / sequences.capacity.max().sum() > 0.99


def test_packs_edge_case_rows_and_split_documents_regardless_of_row_order(spark):
    input_rows = [(None, "a b"), (1, None), (2, ""), (3, "w " * 39), (3, "w " * 39)]
    docs_df = with_clashing_columns(
        documents(spark, input_rows + [(i, "a b c") for i in range(4, 40)])
    )
    packed_rows = rows(pack_documents(docs_df, costs=COSTS, group_pieces=10))
    assert packed_rows == rows(
        pack_documents(docs_df.repartition(5), costs=COSTS, group_pieces=10)
    )
    assert [row[:3] for row in packed_rows[:9]] == [
        *[(None, 0, 3), (1, 0, 1), (2, 0, 1)],
        *sorted([(3, 0, 16), (3, 16, 16), (3, 32, 8)] * 2),
    ]
    for _, sequence in groupby(
        sorted(packed_rows, key=lambda row: row[3]), lambda row: row[3]
    ):
        _, _, sizes, _, _, capacities = zip(*sequence, strict=True)
        assert set(capacities) == {
            min(length for length in COSTS if length >= sum(sizes))
        }


def test_packs_all_rows_with_same_id_and_length_into_balanced_groups(spark):
    docs_df = documents(
        spark, [(None, f"text number {number}") for number in range(997)]
    )
    packed_df = pack_documents(docs_df, costs=COSTS, group_pieces=100)
    group_counts = rows(packed_df.groupBy(F.col("sequence_id") % 10).count())
    assert sorted(size for _, size in group_counts) == [99] * 3 + [100] * 7


def test_empty_input_and_empty_costs(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
    assert pack_documents(documents(spark, [None, ""]), F.length("text")).isEmpty()
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), costs={})
