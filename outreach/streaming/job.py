"""Base class for streaming jobs: checkpointing, on-disk state and idempotent batch writes."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from outreach.session import session_defaults
from outreach.sinks.folder import Folder
from outreach.sources.tables import Table

# There is no watermark, so state is never evicted and must be stored off-heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The row count is only a metric, and costs an extra lookup for every row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# The defaults are set in the session config, so jobs sharing a session must start one at a time.
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job over `source` rows, with its checkpoint and tables stored under `path`.

    On restart, Spark retries the unfinished batch with the same batch id. Tables skip batches
    they have already committed, so no rows are lost or duplicated.
    """

    source: ClassVar[Table]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan, including any stateful operators."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_label: str) -> None:
        """Write one micro-batch of the transformed stream to the job's tables under `batch_label`.

        Evaluating a batch updates any streaming state. It must be evaluated fully and exactly
        once, so a stateful job with several tables materializes the batch with `held`.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` (e.g. "5 minutes"), or availableNow if None."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _QUERY_START_LOCK, session_defaults(self.spark, _STATE_STORE_DEFAULTS):
            return (
                self.transform(stream)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.path}/checkpoint")
                .foreachBatch(
                    lambda batch, batch_id: self.store(batch, f"batch{batch_id}")
                )
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.start(stream).awaitTermination()

    @contextmanager
    def held(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize `df` to a temporary Parquet table for the duration of one batch write."""
        with Folder(self.spark, self.path).staging() as staging_dir:
            df.write.parquet(f"{staging_dir}/rows")
            yield self.spark.read.schema(df.schema).parquet(f"{staging_dir}/rows")
