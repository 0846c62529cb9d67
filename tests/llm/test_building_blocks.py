import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from outreach.llm import parcels, tasks
from outreach.llm.arrays import sort_order
from outreach.llm.components import connected_components
from outreach.llm.tasks import Stages, map_blocks
from outreach.llm.tiles import (
    TILE_KEY,
    replicate_to_tiles,
    plan_cell_splits,
    with_lanes,
)
from outreach.operators.frames import create_literal_df
from tests.llm.support import documents
from tests.support.compare import rows

NUMBERS = st.integers(0, 3) | st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None)
@given(st.lists(st.tuples(NUMBERS, NUMBERS)))
def test_serialization_and_sorting_support_full_int64_range(pairs):
    cols = np.array(pairs, np.int64).reshape(-1, 2).T
    assert (
        parcels.deserialize_columns(parcels.serialize_columns(*cols)).tolist()
        == cols.tolist()
    )
    assert sort_order(*cols).tolist() == sorted(
        range(len(pairs)), key=pairs.__getitem__
    )


def test_reduce_by_key_aggregates_across_batches(monkeypatch):
    monkeypatch.setattr(parcels, "_BUNDLE_ENTRIES", 50)
    keys = np.random.default_rng(1).integers(40, size=(100, 30))
    records = (
        {"parcel": parcels.serialize_columns(chunk, np.ones_like(chunk))}
        for chunk in keys
    )
    assert dict(
        zip(*parcels.reduce_parcels_by_key(records, np.add), strict=True)
    ) == Counter(keys.ravel())


@pytest.mark.parametrize("shards", [4, 5, 60])
def test_shuffle_limits_fan_out_per_block_and_preserves_all_entries(
    spark, monkeypatch, shards
):
    def partition_block(block):
        ids = block["id"].to_numpy()
        yield parcels.partition_entries(shards, ids % shards, ids)

    def sum_shard(shard, records):
        yield [shard], [
            sum(batch.sum() for batch in parcels.iter_entry_batches(records))
        ]

    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    partitioned = map_blocks(
        spark.range(1000, numPartitions=2), partition_block, parcels.PARCELS
    )
    assert partitioned.count() <= 2 * 4
    totals = parcels.map_whole_shards(
        partitioned, shards, sum_shard, "shard int, total long"
    )
    assert rows(totals) == [
        (shard, sum(range(shard, 1000, shards))) for shard in range(shards)
    ]


def test_only_single_row_blocks_exceed_size_limit(spark, monkeypatch):
    monkeypatch.setattr(tasks, "BLOCK_BYTES", 1000)
    docs = documents(spark, ["x" * 100] * 100 + ["x" * 5000]).coalesce(1)
    sizes = rows(
        map_blocks(docs, lambda b: [([b.nbytes], [b.num_rows])], "bytes int, rows int")
    )
    assert sum(count for _, count in sizes) == 101
    assert all(size <= 1000 or count == 1 for size, count in sizes)


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7000, 7000),
    ]
    with Stages(spark) as stages:
        actual = connected_components(
            create_literal_df(spark, edges, "node long, root long"), stages
        )
        assert rows(actual) == [
            *((node, 0) for node in range(1, 300)),
            *((node, 1000) for node in [*range(1001, 1500), 2000]),
        ]


@pytest.mark.parametrize("crowd", [200, 800])
def test_tiles_are_bounded_and_cover_each_non_clique_pair_once(spark, crowd):
    members = spark.range(crowd + 40).selectExpr(
        "1L cell", "id node", "if(id < 40, -1L, 5) clique"
    )
    with Stages(spark) as stages:
        layouts = plan_cell_splits(members, F.lit(1), 20, stages)
        tiles = replicate_to_tiles(with_lanes(members, layouts)).groupBy(*TILE_KEY)
        tiles = tiles.agg(
            F.count_if(~F.col("is_guest")), F.count_if("is_guest")
        ).collect()
    pair_counts = (n * m if a != b else n * (n - 1) / 2 for _, a, b, n, m in tiles)
    assert sum(pair_counts) == 40 * 39 / 2 + 40 * crowd
    assert max(tile[3] + tile[4] for tile in tiles) < 70
    assert len(tiles) == 3 + 2 * crowd / 20
