from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from outreach.llm import embedding_dedup, queries, vector_cells
from outreach.llm.embedding_dedup import IndexConfig, RecallError, find_embedding_groups
from outreach.llm.proximity_graph import build_graph, range_search, robust_prune
from outreach.operators.frames import create_literal_df
from tests.llm.support import find_connected_components, stored, with_clashing_columns
from tests.support.compare import rows

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_similar_vectors(rng, vectors, cosines):
    """Generate random vectors with exactly the given cosine similarities to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    cosines = np.broadcast_to(cosines, len(vectors))[:, None]
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def generate_test_vectors(num_base_vectors, cluster_size):
    """Generate unrelated vectors, pairs above and below 0.95, duplicates, a chain and a dense cluster."""
    rng = np.random.default_rng(1)
    base = normalize(rng.normal(size=(num_base_vectors, 64)))
    chain = [base[:1]]
    for _ in range(5):
        chain.append(generate_similar_vectors(rng, chain[-1], 0.96))
    cluster = generate_similar_vectors(
        rng,
        np.repeat(base[1:2], cluster_size, axis=0),
        rng.uniform(0.97, 1, cluster_size) ** 0.5,
    )
    pairs = generate_similar_vectors(
        rng, base[10:310], np.repeat([0.949, 0.951, 0.98], 100)
    )
    return rng.permutation(np.vstack([base, *chain, cluster, pairs, base[5:15]]))


def check_links_and_get_recall(result, vectors):
    """Check for false positives and return the fraction of linked rows with all their links found."""
    is_link = vectors @ vectors.T >= 0.95
    expected = np.array(
        find_connected_components(range(len(vectors)), lambda i, j: is_link.item(i, j))
    )
    actual = np.array([row[1:3] for row in rows(result)])
    assert (actual[:, 0] <= expected[:, 0]).all()
    assert (expected[actual[:, 1], 1] == expected[:, 1]).all()
    return (actual == expected).all(axis=1)[expected[:, 0] > 0].mean()


def test_robust_prune_drops_edge_covered_by_closer_neighbour():
    angles = np.radians([0, 10, 20, -40])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    assert robust_prune(points @ points.T, np.tile(range(4), (4, 1)), 3)[
        0
    ].tolist() == [1, 3, 0]


def test_range_search_expands_beyond_beam_width():
    vectors = generate_test_vectors(400, 200).astype(np.float32)
    matches = range_search(vectors, build_graph(vectors, 32), vectors, 0.95, beam=12)
    assert (
        sum(len(query) for query, _ in matches)
        >= 0.99 * (vectors @ vectors.T >= 0.95).sum()
    )


def test_query_finds_expected_links_without_false_positives(spark, tmp_path):
    vectors = generate_test_vectors(1800, 900)
    table = pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    result = queries.embedding_duplicates(
        spark, stored(tmp_path, embeddings=table)
    ).toArrow()
    assert check_links_and_get_recall(result, vectors) >= 0.98
    for vec_id, _, component_id, kept, recall in rows(result):
        assert kept == (vec_id == component_id) and recall >= 0.98


def test_deep_tree_with_small_cells_maintains_recall(spark, monkeypatch):
    monkeypatch.setattr(vector_cells, "FAN_OUT", 8)
    vectors = generate_test_vectors(400, 350)
    embeddings_df = create_literal_df(spark, enumerate(vectors.tolist()), SCHEMA)
    assert (
        check_links_and_get_recall(
            find_embedding_groups(
                embeddings_df, index=IndexConfig(cell_rows=64, widenings=0)
            ),
            vectors,
        )
        >= 0.9
    )


def test_each_cell_receives_only_intra_cell_edges_of_merged_graph(spark, monkeypatch):
    original_search = embedding_dedup._search
    rows_by_cell = defaultdict(list)

    def spy_search(tiles_df, *args):
        for row in sorted(tiles_df.collect(), key=lambda row: row.node):
            rows_by_cell[row.cell].append(row)
        return original_search(tiles_df, *args)

    monkeypatch.setattr(embedding_dedup, "_search", spy_search)
    vectors = np.random.default_rng(4).normal(size=(400, 64))
    embeddings_df = create_literal_df(spark, enumerate(vectors.tolist()), SCHEMA)
    find_embedding_groups(embeddings_df, index=IndexConfig(cell_rows=64, overlap=4))

    merged_graph = defaultdict(set)
    for members in rows_by_cell.values():
        graph = build_graph(
            vector_cells.unit_vectors(members).astype(np.float32), IndexConfig.degree
        )
        for row, targets in zip(members, graph, strict=True):
            merged_graph[row.node] |= {members[target].node for target in targets} - {
                row.node
            }
    assert len(merged_graph) == len(vectors)
    for members in rows_by_cell.values():
        nodes = {row.node for row in members}
        for row in members:
            assert sorted(row.neighbours) == sorted(merged_graph[row.node] & nodes)


def test_failed_recall_audit_raises(spark):
    embeddings_df = create_literal_df(
        spark, enumerate(generate_test_vectors(400, 0).tolist()), SCHEMA
    )
    with pytest.raises(RecallError):
        find_embedding_groups(
            embeddings_df,
            index=IndexConfig(cell_rows=16, overlap=1, min_recall=1, widenings=0),
        )


def test_finds_pairs_near_threshold_across_many_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_cells, "FAN_OUT", 8)
    rng = np.random.default_rng(2)
    base = normalize(rng.normal(size=(2000, 64)))
    vectors = np.vstack([base, generate_similar_vectors(rng, base[:500], 0.9505)])
    embeddings_df = create_literal_df(spark, enumerate(vectors.tolist()), SCHEMA)
    index_config = IndexConfig(cell_rows=48, min_recall=0, widenings=0)
    assert (
        find_embedding_groups(embeddings_df, index=index_config)
        .filter("n_links = 1")
        .count()
        >= 990
    )


def test_overlap_scales_with_row_count_unless_configured():
    assert [
        IndexConfig().overlap_for(size) for size in (0, 8192, 10**5, 10**6)
    ] == [3, 3, 7, 10]
    assert IndexConfig(overlap=2).overlap_for(10**6) == 2


def test_recall_audit_detects_missed_pair_despite_dense_cluster(spark, monkeypatch):
    original_search = embedding_dedup._search
    monkeypatch.setattr(
        embedding_dedup, "_search", lambda *args: original_search(*args).limit(0)
    )
    rng = np.random.default_rng(3)
    base = normalize(rng.normal(size=(100, 64)))
    cluster = generate_similar_vectors(rng, np.repeat(base[1:2], 1500, axis=0), 0.999)
    vectors = np.vstack([base, generate_similar_vectors(rng, base[:1], 0.96), cluster])
    embeddings_df = create_literal_df(spark, enumerate(vectors.tolist()), SCHEMA)
    with pytest.raises(RecallError, match="only 0.0%"):
        find_embedding_groups(
            embeddings_df, index=IndexConfig(audit_rows=16, widenings=0)
        )


def test_recall_is_null_when_audit_finds_no_links(spark):
    embeddings_df = create_literal_df(spark, enumerate(np.eye(4).tolist()), SCHEMA)
    assert [row[4] for row in rows(find_embedding_groups(embeddings_df))] == [None] * 4


def test_invalid_vectors_have_no_links_and_duplicate_rows_are_grouped(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    valid_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [2.0, 0.1]),
    ]
    embeddings_df = create_literal_df(
        spark, [*enumerate(invalid_vectors), *valid_rows, (30, [1.0, 0.0, 0.0])], SCHEMA
    )
    assert [
        row[:4]
        for row in rows(find_embedding_groups(with_clashing_columns(embeddings_df)))
    ] == [
        (None, 3, 20, False),
        *((i, 0, i, True) for i in range(12)),
        (20, 3, 20, True),
        *[(21, 3, 20, False)] * 2,
        (30, 0, 30, True),
    ]


def test_empty_input(spark):
    assert find_embedding_groups(create_literal_df(spark, [], SCHEMA)).isEmpty()
