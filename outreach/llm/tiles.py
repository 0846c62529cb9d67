"""Split cells of duplicate candidates into size-limited tasks without missing any pair.

A cell too large for one task is hashed into buckets (lanes), and each pair of lanes forms a tile.
A clique is a group of near-duplicates already known to be connected. Its lanes are never compared
with each other, so the cost of a large near-duplicate group is linear rather than quadratic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.llm.tasks import Stages

NO_CLIQUE = -1
TILE_KEY = ("cell", "host_lane", "guest_lane")


def plan_cell_splits(
    members: DataFrame, weight: Column, capacity: int, stages: Stages
) -> DataFrame:
    """Return the `layout` (lane count per clique) of each cell that needs more than one lane."""
    lanes = members.groupBy("cell", "clique").agg(
        F.ceil(F.sum(weight) / capacity).alias("lanes")
    )
    layout = F.map_from_entries(F.collect_list(F.struct("clique", "lanes")))
    cells = lanes.groupBy("cell").agg(
        layout.alias("layout"), F.sum("lanes").alias("lanes")
    )
    return stages.lookup(cells.filter("lanes > 1").drop("lanes"))


def with_lanes(members: DataFrame, cell_splits: DataFrame) -> DataFrame:
    """Add the `lane` and cell `layout` columns to each (cell, node, clique) row."""
    bucket = F.pmod(F.xxhash64("node"), F.col("layout")[F.col("clique")])
    return (
        members.join(cell_splits, "cell", "left")
        .withColumn(
            "layout",
            F.coalesce("layout", F.create_map("clique", F.lit(1).cast("long"))),
        )
        .withColumn("lane", F.array("clique", bucket))
    )


def replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each `with_lanes` row to every tile it belongs to, and repartition by TILE_KEY.

    In a tile with two lanes, `is_guest` marks the rows of one lane, to be compared with those of
    the other. It is always false in a tile that compares a lane with itself.
    """

    def list_lanes(clique: Column) -> Column:
        buckets = F.sequence(F.lit(0).cast("long"), F.col("layout")[clique] - 1)
        return F.transform(buckets, lambda bucket: F.array(clique, bucket))

    partner_cliques = F.filter(
        F.map_keys("layout"), lambda c: (c != F.col("clique")) | (c == NO_CLIQUE)
    )
    return (
        members.withColumn(
            "partner", F.explode(F.flatten(F.transform(partner_cliques, list_lanes)))
        )
        .withColumns(
            {
                "host_lane": F.least("lane", "partner"),
                "guest_lane": F.greatest("lane", "partner"),
                "is_guest": F.col("lane") > F.col("partner"),
            }
        )
        .drop("layout", "lane", "partner")
        .repartition(*TILE_KEY)
    )
