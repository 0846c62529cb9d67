import random
import re
from collections import Counter

import numpy as np
import pytest

from outreach.llm import queries, queries_sql
from outreach.llm.count_tree import CountTree, count_vectors
from outreach.llm.jaccard_join import drop_near_duplicates, find_jaccard_groups
from outreach.llm.tasks import Stages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    find_connected_components,
    lower_words,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support.compare import assert_same_table, rows


def brute_force_jaccard_groups(texts, width, percent):
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(bool(words), len(words) - width + 1))
        }
        for words in map(lower_words, texts)
    ]

    def is_linked(i, j):
        return shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= percent * len(shingle_sets[i] | shingle_sets[j])

    return [
        (i, len(shingle_sets[i]), *g)
        for i, g in enumerate(find_connected_components(range(len(texts)), is_linked))
    ]


def generate_overlapping_texts():
    """Generate near-duplicates, a chain of edits, small-vocabulary texts and texts sharing a passage."""
    rng = random.Random(1)
    base = generate_text("base", 150)
    chain = [generate_text("chain", 100)]
    for step in range(12):
        chain.append(replace_words(chain[-1], step, 1))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *(replace_words(base, seed, seed % 5) for seed in range(150)),
        *(" ".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(150)),
        *(
            f"{generate_text('passage')} {generate_text(seed, seed)}"
            for seed in range(30)
        ),
        base.upper(),
    ]
    return rng.sample(texts, len(texts))


def test_count_tree_finds_all_similar_sets_and_prunes_unrelated_sets():
    rng = np.random.default_rng(1)
    token_sets = [rng.integers(2**50, size=rng.integers(50, 400)) for _ in range(300)]
    token_sets += [tokens[: len(tokens) * 9 // 10] for tokens in token_sets]
    points = count_vectors(token_sets)
    tree = CountTree(points)
    for i in range(600):
        assert sorted(tree.search(points[i], 80)) == [i % 300, i % 300 + 300]


@pytest.mark.parametrize(
    ("width", "percent", "sizes"),
    [
        (3, 90, {}),
        (3, 90, {"lane_texts": 16}),
        (5, 80, {"lane_texts": 24, "shard_entries": 4000}),
    ],
)
def test_groups_and_links_match_brute_force_regardless_of_partitioning(
    spark, width, percent, sizes
):
    texts = generate_overlapping_texts()
    groups_df = find_jaccard_groups(
        with_clashing_columns(documents(spark, texts)), width, percent, **sizes
    )
    assert rows(groups_df) == brute_force_jaccard_groups(texts, width, percent)


def test_dedup_keeps_one_row_per_group_and_preserves_schema(spark):
    texts = generate_overlapping_texts()
    duplicate_rows = [pair for pair in enumerate(texts) if lower_words(pair[1])][:50]
    docs_df = with_clashing_columns(
        documents(spark, [*enumerate(texts), *duplicate_rows])
    )
    deduped_df = drop_near_duplicates(docs_df, lane_texts=16)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        (i, texts[i])
        for i, _, _, component_id in brute_force_jaccard_groups(texts, 5, 80)
        if i == component_id
    ]
    assert rows(deduped_df.select("doc_id", "text")) == expected


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    def make_number_text(count):
        return " ".join(map(str, range(count)))

    long_text = generate_text("long", 100_000)
    input_rows = [
        (5, make_number_text(102)),
        (5, make_number_text(102)),
        (None, make_number_text(92)),
        (7, make_number_text(82)),
    ]
    input_rows += [(8, long_text), (9, f"{long_text} and more"), (9, "other")]
    groups_df = find_jaccard_groups(documents(spark, input_rows), 3, 90)
    assert [(row[0], *row[2:]) for row in rows(groups_df)] == [
        *[(None, 2, 5), (5, 2, 5), (5, 2, 5)],
        *[(7, 0, 7), (8, 1, 8), (9, 0, 9), (9, 1, 8)],
    ]


def test_text_is_not_shuffled_and_corpus_is_shingled_once(spark, monkeypatch):
    plans, original_store = [], Stages.store

    def spy_store(stages, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(stages, df)

    monkeypatch.setattr(Stages, "store", spy_store)
    find_jaccard_groups(
        documents(spark, [generate_text(1), generate_text(1), generate_text(2)])
    )
    assert not re.search(r"Exchange \w+\(text#", "".join(plans))
    # The second pass is over the candidates only.
    assert len(re.findall(r"MapInArrow \w+\([^)]*text#", "".join(plans))) == 2


def test_groups_exact_duplicates_across_partitions_regardless_of_id(spark):
    base = generate_text("base", 150)
    texts = [base, replace_words(base, 1, 1), generate_text("other"), None, " "]
    input_rows = [(doc_id, text) for doc_id in (None, 9, 9, 4) for text in texts]
    groups_df = find_jaccard_groups(
        documents(spark, input_rows).repartition(3), 3, 90, shard_entries=300
    )
    assert Counter(rows(groups_df)) == Counter(
        (doc_id, *row)
        for doc_id in (None, 9, 9, 4)
        for row in [
            (148, 7, 4),
            (148, 7, 4),
            (78, 3, 4),
            (0, 0, doc_id),
            (0, 0, doc_id),
        ]
    )


def test_empty_input(spark):
    assert find_jaccard_groups(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, corpus, corpus_dir):
    expected = run_duckdb_query(queries_sql.SHINGLE_COMPONENTS, documents=corpus)
    assert_same_table(queries.jaccard_components(spark, corpus_dir).toArrow(), expected)
