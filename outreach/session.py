"""Spark session setup and scratch tables on shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from outreach.sinks.folder import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("table_scope", default=None)


def build_session(options: dict[str, str] | None = None) -> SparkSession:
    """Build the CLI's session. Master, memory and parallelism are left to the cluster config."""
    return (
        SparkSession.builder.appName("outreach")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # IDs compress well, so one megabyte holds enough rows to justify several tasks.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "32k")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=options or {})
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks share this machine's files and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives their loss."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="outreach-"))
    return sc.getCheckpointDir()


def generate_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/outreach/{purpose}-{uuid.uuid4().hex}"


class ScratchTables:
    """Temporary tables on shared storage that survive executor loss.

    Tables are deleted when the `with` block exits or `close` is called. Otherwise they are deleted
    when the enclosing `table_scope` exits or, if there is none, when the application ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = TemporaryFolder(
            spark, f"{shared_root(spark).rstrip('/')}/outreach"
        )
        if scope := _SCOPE.get():
            scope.callback(self.close)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self.close()

    def new_path(self) -> str:
        return self._folder / uuid.uuid4().hex

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize `frame` as Parquet, which allows column pruning and accurate size stats."""
        path = self.new_path()
        frame.write.parquet(path)
        return self._spark.read.schema(frame.schema).parquet(path)

    def close(self) -> None:
        self._folder.remove()


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame that a result depends on until the caller's `table_scope` exits.

    Use a `ScratchTables` block for intermediate tables that are only needed to compute a result.
    """
    return ScratchTables(frame.sparkSession).store(frame)


@contextmanager
def table_scope() -> Iterator[None]:
    """On exit, delete all scratch tables created in the block. Consume results before exiting."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset config keys to queries started inside the block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
