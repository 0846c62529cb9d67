"""Helpers to run array code on size-limited batches in Spark tasks and materialize the results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outreach.operators.frames import broadcast_if_small
from outreach.session import ScratchTables, session_defaults

BLOCK_BYTES = 4 * 1024 * 1024
BLOCK_ROWS = 4096

Record = dict[str, Any]
Columns = Sequence[Any]

_MOST_TASKS = 100_000
_OUTPUTS_PER_BATCH = 512
_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Stages(ScratchTables):
    """A job's intermediate tables. Materializing one cleans up its upstream shuffle files."""

    def store(self, df: DataFrame) -> DataFrame:
        with session_defaults(df.sparkSession, _DROP_SHUFFLE_FILES):
            return super().store(df)

    def lookup(self, df: DataFrame) -> DataFrame:
        """Materialize a lookup table with unique keys for a join whose other side may be skewed.

        It is broadcast if small enough. Otherwise adaptive query execution splits the hot key.
        """
        return broadcast_if_small(self.store(df))


def repartition_evenly(df: DataFrame, column: str, n_groups: int) -> DataFrame:
    """Repartition `n_groups` equal-sized groups by id, more evenly than hash partitioning."""
    return df.repartitionById(min(n_groups, _MOST_TASKS), column)


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to blocks capped at BLOCK_ROWS and BLOCK_BYTES. A single row may be larger."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(map(func, _blocks(batches)), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: Sequence[str],
    func: Callable[[Any, Iterator[Record]], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call `func` with each key in a partition and an iterator over its rows, sorted by `order`.

    The caller controls partitioning. Unlike `applyInArrow`, groups are streamed, not fully loaded.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for block in _blocks(batches) for row in block.to_pylist())
        groups = groupby(rows, itemgetter(*key))
        return _to_record_batches((func(*group) for group in groups), arrow_schema)

    return df.sortWithinPartitions(*key, *order).mapInArrow(process_partition, schema)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows > BLOCK_ROWS or (
            batch.num_rows > 1 and batch.nbytes > BLOCK_BYTES
        ):
            midpoint = batch.num_rows // 2
            yield from _blocks([batch.slice(0, midpoint), batch.slice(midpoint)])
        elif batch.num_rows:
            yield batch


def _to_record_batches(
    results: Iterable[Iterable[Columns]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for result in results:
        for columns in result:
            buffer.append(pa.record_batch(list(columns), schema=schema))
            buffer_bytes += buffer[-1].get_total_buffer_size()
            if buffer_bytes >= BLOCK_BYTES or len(buffer) >= _OUTPUTS_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
