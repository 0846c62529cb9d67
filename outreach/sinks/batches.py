"""Parquet tables written in labelled batches, which makes writes idempotent."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outreach.operators.frames import create_literal_df, union_all
from outreach.operators.ordered import deduplicate_and_sort
from outreach.sinks.folder import Folder

REMOVED = "removed"
BATCHES_PER_SNAPSHOT = 32
RANGE_BITS = 28

_RANGE = "key_range"
_MOST_RANGES = 4096


class Batch(NamedTuple):
    """A subdirectory of a table. A "snapshot" holds the full table; a "delta" holds changes."""

    number: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:09d}-{self.kind}-{self.label}"


class AppendOnlyTable:
    """An append-only table that skips any batch whose label is already committed.

    The cost of an append depends only on the batch size. Reads scan the latest snapshot and later
    deltas, which are periodically compacted into a new snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def exists(self) -> bool:
        return bool(self._batches())

    def has(self, label: str) -> bool:
        return any(batch.label == label for batch in self._batches())

    def add(self, df: DataFrame, label: str) -> None:
        self._add(df, label, self._batches())

    def add_new(
        self, df: DataFrame, label: str, key: Sequence[str] | None = None
    ) -> None:
        """Insert rows with a new `key` (default: all columns). `df` must be deduplicated."""
        batches = self._batches()
        existing_df = self._read(batches)
        join_condition = [
            df[name].eqNullSafe(existing_df[name]) for name in key or df.columns
        ]
        self._add(df.join(existing_df, join_condition, "left_anti"), label, batches)

    def compact(self) -> None:
        """Compact the table into a snapshot so that reads are a plain scan."""
        self._compact(self._batches(), fewest_deltas=1)

    def read(self) -> DataFrame:
        return self._read(self._batches())

    def _batches(self) -> list[Batch]:
        parts = (name.split("-", 2) for name in self._folder.names())
        return [Batch(int(number), kind, label) for number, kind, label in parts]

    def _read(self, batches: list[Batch]) -> DataFrame:
        snapshot, deltas = _current(batches)
        return self._scan(snapshot + deltas)

    def _add(self, df: DataFrame, label: str, batches: list[Batch]) -> None:
        self._compact(self._commit(df, "delta", label, batches), BATCHES_PER_SNAPSHOT)

    def _compact(self, batches: list[Batch], fewest_deltas: int) -> None:
        if len(_current(batches)[1]) >= fewest_deltas:
            self._fold(batches, f"through-{batches[-1].number}")

    def _fold(self, batches: list[Batch], label: str) -> None:
        self._commit(self._read(batches), "snapshot", label, batches)

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        label: str,
        batches: list[Batch],
        by: str | None = None,
    ) -> list[Batch]:
        """Commit a batch unless its label is already in `batches`, and return all batches."""
        new_batch = Batch(batches[-1].number + 1 if batches else 0, kind, label)
        # Compute even a duplicate batch, because doing so advances the streaming state.
        with self._folder.staging() as staging_dir:
            df.write.parquet(f"{staging_dir}/rows", partitionBy=by)
            if any(batch.label == label for batch in batches):
                return batches
            self._folder.put(f"{staging_dir}/rows", new_batch.name)
        return [*batches, new_batch]

    def _scan(self, batches: Sequence[Batch]) -> DataFrame:
        return self._scan_folders(batch.name for batch in batches)

    def _scan_folders(self, names: Iterable[str]) -> DataFrame:
        paths = [self._folder / name for name in names]
        if not paths:
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)


class KeyedTable(AppendOnlyTable):
    """An upsert table that keeps the latest row per key. A true `removed` flag deletes the key.

    Each batch must contain at most one row per key.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        super().__init__(spark, path, f"{schema}, {REMOVED} boolean")
        self._key = list(key)

    def fill(self, df: DataFrame) -> None:
        """Initialize the table from `df` (one row per key). Do nothing if it already exists."""
        if not self.exists():
            self.replace(df, "initial")

    def replace(self, df: DataFrame, label: str) -> None:
        """Overwrite the table with `df`, which must have one row per key."""
        self._commit(df, "snapshot", label, self._batches())

    def _read(self, batches: list[Batch]) -> DataFrame:
        snapshot, deltas = _current(batches)
        df = self._scan(snapshot)
        if deltas:
            unchanged_df = df.join(
                self._scan(deltas).select(*self._key), self._key, "left_anti"
            )
            upserts_df = self._latest(deltas).filter(~F.col(REMOVED).eqNullSafe(True))
            df = upserts_df.unionByName(unchanged_df) if snapshot else upserts_df
        return df.drop(REMOVED)

    def _latest(self, deltas: Sequence[Batch]) -> DataFrame:
        if len(deltas) == 1:
            return self._scan(deltas)
        delta_dfs = (
            self._scan([d]).withColumn("batch", F.lit(d.number)) for d in deltas
        )
        newest_first = Window.partitionBy(*self._key).orderBy(F.desc("batch"))
        return (
            union_all(delta_dfs)
            .withColumn("age", F.row_number().over(newest_first))
            .filter("age = 1")
            .drop("batch", "age")
        )


class RangePartitionedTable(KeyedTable):
    """A keyed table range-partitioned on an integer key, for data too large to join or rewrite.

    Reads join only the partitions affected by deltas, and snapshots contain only those partitions,
    so each is read from the latest snapshot that has it. A range spans 2^RANGE_BITS keys and is
    sorted by `order`. Range IDs wrap around, which bounds the partition count for any set of keys.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, order: str
    ) -> None:
        super().__init__(spark, path, schema, [key])
        self._range = F.pmod(
            F.shiftright(F.zeroifnull(key), RANGE_BITS), F.lit(_MOST_RANGES)
        )
        self._order = _RANGE, order, key

    def replace(self, df: DataFrame, label: str) -> None:
        """Overwrite the range partitions present in `df`, dropping duplicate rows."""
        sorted_df = deduplicate_and_sort(
            df.withColumn(_RANGE, self._range), *self._order
        )
        self._commit(sorted_df, "snapshot", label, self._batches(), by=_RANGE)

    def _fold(self, batches: list[Batch], label: str) -> None:
        self.replace(self._untouched_and_changed(batches)[1], label)

    def _read(self, batches: list[Batch]) -> DataFrame:
        df = union_all(self._untouched_and_changed(batches))
        return df.filter(~F.col(REMOVED).eqNullSafe(True)).drop(REMOVED)

    def _untouched_and_changed(self, batches: list[Batch]) -> list[DataFrame]:
        """Read unaffected and changed partitions, keeping tombstones so that none becomes empty."""
        range_paths = {
            int(name.removeprefix(f"{_RANGE}=")): f"{batch.name}/{name}"
            for batch in batches
            if batch.kind == "snapshot"
            for name in Folder(self._spark, self._folder / batch.name).names()
        }
        _, deltas = _current(batches)
        if not deltas:
            return [self._scan_folders(range_paths.values())]
        delta_keys = self._scan(deltas).select(*self._key)
        delta_ranges = set(delta_keys.agg(F.collect_set(self._range)).first()[0])
        unaffected_df = self._scan_folders(
            range_paths[r] for r in range_paths.keys() - delta_ranges
        )
        affected_df = self._scan_folders(
            range_paths[r] for r in range_paths.keys() & delta_ranges
        )
        unchanged_df = affected_df.join(delta_keys, self._key, "left_anti")
        return [unaffected_df, unchanged_df.unionByName(self._latest(deltas))]


def _current(batches: list[Batch]) -> tuple[list[Batch], list[Batch]]:
    """Return the latest snapshot, if any, and the deltas committed after it."""
    snapshot = [batch for batch in batches if batch.kind == "snapshot"][-1:]
    return snapshot, [batch for batch in batches if not snapshot or batch > snapshot[0]]
