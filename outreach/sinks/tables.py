"""Parquet tables that are overwritten in full, by month or by send list."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.operators.send_lists import LIST_KEY, SendList
from outreach.sinks.folder import Folder
from outreach.sources.tables import SENT_LISTS


def write_table(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `frame` as table `name` in `folder`, archiving any older version, and read it back."""
    spark = frame.sparkSession
    target = Folder(spark, folder)
    with target.staging() as staging_dir:
        frame.write.parquet(f"{staging_dir}/{name}")
        target.put(f"{staging_dir}/{name}", name)
    return spark.read.schema(frame.schema).parquet(target / name)


def publish_lists(df: DataFrame, path: str, expected: Sequence[SendList] = ()) -> None:
    """Publish the send lists in `df`, leaving all other lists at `path` unchanged.

    An `expected` list with no rows is treated as empty, so its previous version is archived.
    """
    target = Folder(df.sparkSession, path)
    expected_partitions = [
        "/".join(map("{}={}".format, LIST_KEY, key)) for key in expected
    ]
    with _stage_lists(df, target) as staged:
        _replace_partitions(
            staged, target, {*staged.names(depth=len(LIST_KEY)), *expected_partitions}
        )


def publish_months(df: DataFrame, path: str, months: Sequence[date]) -> None:
    """Overwrite entire campaign month partitions, which also removes lists that are now empty."""
    target = Folder(df.sparkSession, path)
    with _stage_lists(df, target) as staged:
        _replace_partitions(
            staged, target, {f"campaign_month={month}" for month in months}
        )


def read_published_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read all send lists published at `path`."""
    raw_df = spark.read.schema(SENT_LISTS.schema).parquet(path)
    # Partition paths encode empty strings and nulls the same way; these columns are never null.
    filled_df = raw_df.withColumns(
        {c: F.coalesce(c, F.lit("")) for c in ("region", "channel")}
    )
    return filled_df.select(*SENT_LISTS.columns)


@contextmanager
def _stage_lists(lists: DataFrame, target: Folder) -> Iterator[Folder]:
    """Stage each list in a few files. Rebalancing splits lists that are too large for one task."""
    rebalanced_df = lists.select(*SENT_LISTS.columns).hint("rebalance", *LIST_KEY)
    with target.staging() as staging_dir:
        rebalanced_df.write.partitionBy(*LIST_KEY).parquet(f"{staging_dir}/lists")
        yield Folder(lists.sparkSession, f"{staging_dir}/lists")


def _replace_partitions(staged: Folder, target: Folder, partitions: set[str]) -> None:
    """Replace each partition with its staged version, or just archive it if none was staged."""
    for name in sorted(partitions):
        if staged.has(name):
            target.put(staged / name, name)
        else:
            target.supersede([name])
