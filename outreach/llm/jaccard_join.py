"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

Identical texts are deduplicated by digest, and the rest are bucketed into cells by their rare
shingles. Within each cell, an R-tree of count vectors generates the candidate pairs whose overlap
bound meets the threshold. Candidates are then verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.llm.arrays import offsets, slice_indices
from outreach.llm.components import (
    LINK_SUMMARY_SCHEMA,
    assign_duplicate_groups,
    summarize_links,
)
from outreach.llm.count_tree import CountTree, SetTable, count_vectors, is_similar
from outreach.llm.documents import WORD, to_keyed_rows
from outreach.llm.parcels import SHARD_ENTRIES, shard_count
from outreach.llm.shingles import candidate_cells, shingle_sets
from outreach.llm.tasks import Columns, Record, Stages, map_blocks, map_groups
from outreach.llm.tiles import (
    NO_CLIQUE,
    TILE_KEY,
    replicate_to_tiles,
    plan_cell_splits,
    with_lanes,
)
from outreach.operators.frames import broadcast_if_small

TEXTS_PER_LANE = 1024

# A text with more shingles than this counts as multiple texts when sizing a lane.
_SHINGLES_PER_TEXT = 512
_BYTES_PER_WORD = 6


def find_jaccard_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    shard_entries: int = SHARD_ENTRIES,
    lane_texts: int = TEXTS_PER_LANE,
) -> DataFrame:
    """Return doc_id, n_shingles, n_links (other directly linked rows) and component_id per row.

    A text's shingle set is its distinct n-grams of `width` words, with ASCII letters lowercased; a
    shorter text is a single shingle. Two rows are linked if their Jaccard similarity is at least
    `percent`, and component_id is the smallest doc_id in the connected component. Texts that are
    null or have no words are never linked. Repeated rows count as ordinary duplicates, and null ids
    are ignored when choosing component_id. Other columns are ignored. `shard_entries` and
    `lane_texts` only affect task size.
    """
    groups = _groups_by_digest(
        docs, width, percent, (100 + percent) / 2, shard_entries, lane_texts
    )
    doc_digests = docs.select(F.col("doc_id").cast("long"), _text_digest(F.col("text")))
    return doc_digests.join(groups, "digest", "left").select(
        "doc_id",
        F.coalesce("size", F.lit(0)).alias("n_shingles"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    shard_entries: int = SHARD_ENTRIES,
    lane_texts: int = TEXTS_PER_LANE,
) -> DataFrame:
    """Keep the row with the smallest doc_id in each `find_jaccard_groups` component.

    All columns are preserved, and only one row is kept on a tie. Texts with no words are never
    linked, so they are all kept.
    """
    groups = _groups_by_digest(docs, width, percent, percent, shard_entries, lane_texts)
    duplicate_groups = groups.filter("n_links > 0").select(
        "digest", "root", "component_id"
    )
    keyed_docs = to_keyed_rows(docs).withColumn(
        "digest", _text_digest(F.col("row.text"))
    )
    keyed_docs = keyed_docs.join(
        Stages(docs.sparkSession).lookup(duplicate_groups), "digest", "left"
    )
    min_id_rows = keyed_docs.filter(
        "root IS NOT NULL AND key.doc_id <=> component_id"
    ).groupBy("root")
    representatives = min_id_rows.agg(F.min_by("row", "key").alias("row"))
    return (
        keyed_docs.filter("root IS NULL")
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def _text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256)).alias("digest")


def _groups_by_digest(
    docs: DataFrame,
    width: int,
    percent: int,
    clique_percent: float,
    shard_entries: int,
    lane_texts: int,
) -> DataFrame:
    """Materialize size, n_links, root and component_id for each distinct text that has words.

    Texts that are at least `clique_percent` similar to the same centre text are not compared with
    each other. Setting it to `percent` keeps the components exact. Setting it halfway between
    `percent` and 100 also keeps n_links exact, as Jaccard distance obeys the triangle inequality.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    spark = docs.sparkSession
    with Stages(spark) as stages:
        with Stages(spark) as input_stages:
            texts = input_stages.store(_assign_node_ids(docs))
            n_words = (texts.agg(F.sum("bytes")).first()[0] or 0) // _BYTES_PER_WORD
            node_texts = texts.select("node", "text")
            n_shards = shard_count(n_words, shard_entries)
            cells = candidate_cells(node_texts, width, percent, n_shards, input_stages)
            node_cells = stages.store(cells.join(_deduplicate_texts(texts), "node"))
            candidates = stages.store(
                _find_candidates(node_cells, lane_texts // 8, stages)
            )
            node_ids = broadcast_if_small(candidates.select("node"))
            sets = stages.store(
                _build_shingle_sets(texts.join(node_ids, "node", "left_semi"), width)
            )
        cliques = stages.store(
            _assign_cliques(candidates, sets, clique_percent, stages)
        )
        members = candidates.join(cliques, "node", "left").select(
            "node",
            "size",
            "copies",
            "cells",
            F.explode("cells").alias("cell"),
            F.coalesce("clique", F.lit(NO_CLIQUE)).alias("clique"),
        )
        text_weight = F.greatest(F.col("size") / _SHINGLES_PER_TEXT, F.lit(1))
        members = with_lanes(
            members, plan_cell_splits(members, text_weight, lane_texts, stages)
        )
        tiles = replicate_to_tiles(members.join(sets, "node"))
        nodes = node_cells.select("node", "digest", "first_id", "copies", "size")
        groups = assign_duplicate_groups(
            nodes, cliques, _join_tiles(tiles, percent), stages
        )
        return Stages(spark).store(groups)


def _assign_node_ids(docs: DataFrame) -> DataFrame:
    """Assign a `node` id to each row that has words. Ids are only stable once materialized."""
    return docs.filter(F.col("text").rlike(WORD)).select(
        F.monotonically_increasing_id().alias("node"),
        F.col("doc_id").cast("long"),
        "text",
        _text_digest(F.col("text")),
        F.octet_length("text").alias("bytes"),
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Return the smallest `node`, smallest doc_id (`first_id`) and count (`copies`) per digest."""
    return texts.groupBy("digest").agg(
        F.min("node").alias("node"),
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("copies"),
    )


def _find_candidates(
    node_cells: DataFrame, skew_threshold: int, stages: Stages
) -> DataFrame:
    """Return the texts that share a cell with another text, along with those `cells`.

    If a text's largest cell has more than `skew_threshold` texts, `centre` is that cell's most
    representative text. Otherwise it is null.
    """
    members = node_cells.withColumn("cell", F.explode(F.array_distinct("cells")))
    representative = F.max_by("node", F.struct("rarest", "node"))
    cells = members.groupBy("cell").agg(
        F.count("*").alias("texts"), representative.alias("centre")
    )
    centre = F.when(
        F.max("texts") > skew_threshold, F.max_by("centre", F.struct("texts", "cell"))
    )
    return (
        members.join(stages.lookup(cells.filter("texts > 1")), "cell")
        .groupBy("node", "size", "copies")
        .agg(F.collect_list("cell").alias("cells"), centre.alias("centre"))
    )


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        sizes, shingles = shingle_sets(batch["text"], width)
        sets = np.split(shingles, offsets(sizes)[1:-1])
        yield batch["node"], [shingle_set.tobytes() for shingle_set in sets]

    return map_blocks(
        texts.select("node", "text"), shingle_batch, "node long, shingles binary"
    )


def _assign_cliques(
    candidates: DataFrame, sets: DataFrame, percent: float, stages: Stages
) -> DataFrame:
    """Return (node, clique) for each text that is at least `percent` similar to its centre."""

    def match_centres(batch: pa.RecordBatch) -> Iterator[Columns]:
        is_match = []
        for row in batch.to_pylist():
            node_set, centre_set = (
                np.frombuffer(row[c], np.int64) for c in ("shingles", "central")
            )
            overlap = len(np.intersect1d(node_set, centre_set, assume_unique=True))
            is_match.append(
                is_similar(overlap, len(node_set) + len(centre_set), percent)
            )
        yield batch["node"].filter(is_match), batch["centre"].filter(is_match)

    node_centres = candidates.select("node", "centre").dropna()
    centres = sets.toDF("centre", "central").join(
        node_centres.select("centre").distinct(), "centre"
    )
    pairs = sets.join(node_centres, "node").join(stages.lookup(centres), "centre")
    return map_blocks(pairs, match_centres, "node long, clique long")


def _join_tiles(tiles: DataFrame, percent: int) -> DataFrame:
    """Run the similarity join within each tile and return LINK_SUMMARY_SCHEMA rows.

    Each pair is only compared in the first cell that contains both texts.
    """

    def join_tile(tile_key: tuple, members: Iterator[Record]) -> Iterator[Columns]:
        (cell, host_lane, guest_lane), rows = tile_key, list(members)
        n_hosts = sum(not row["is_guest"] for row in rows)
        queries = np.arange(1 if host_lane == guest_lane else n_hosts, len(rows))
        if not n_hosts or not len(queries):
            return
        shingles = [np.frombuffer(row["shingles"], np.int64) for row in rows]
        vectors = count_vectors(shingles)
        sets = SetTable(shingles)
        prior_cells = SetTable(
            [np.array([c for c in r["cells"] if c < cell], np.int64) for r in rows]
        )
        tree, matches = CountTree(vectors[:n_hosts]), []
        for query in queries:
            candidates = tree.search(vectors[query], percent)
            candidates = candidates[candidates < query]
            candidates = candidates[prior_cells.shared(query, candidates) == 0]
            size_sums = sets.sizes[query] + sets.sizes[candidates]
            matches.append(
                candidates[
                    is_similar(sets.shared(query, candidates), size_sums, percent)
                ]
            )
        nodes, copies = np.array([(row["node"], row["copies"]) for row in rows]).T
        query_indices = queries[slice_indices([len(matched) for matched in matches])]
        yield summarize_links(nodes, copies, query_indices, np.concatenate(matches))

    return map_groups(tiles, TILE_KEY, join_tile, LINK_SUMMARY_SCHEMA, ["is_guest"])
