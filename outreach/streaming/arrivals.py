"""Streaming file sources, and helpers to replay a stored table as a file stream."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from outreach.operators.frames import union_all
from outreach.sinks.batches import AppendOnlyTable
from outreach.sinks.folder import Folder
from outreach.sources.tables import Table
from outreach.sources.workbooks import WORKBOOK_GLOB, to_workbook_files
from outreach.streaming.job import StreamJob

# Maximum micro-batch size when processing a backlog.
BYTES_PER_BATCH = 16 * 1024**3

# By default Spark skips a file that is a week older than the newest it has seen, but a file that
# is moved or copied into a directory often keeps its modification time.
_UNLIMITED_FILE_AGE = "36500d"
# Small enough for a replayed batch to be read by several tasks.
_ROWS_PER_FILE = 250_000
_FILE_VERSION_SCHEMA = "path string, modificationTime timestamp, length bigint"
_BINARY_FILE_SCHEMA = f"{_FILE_VERSION_SCHEMA}, content binary"
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")


def read_parquet_stream(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Stream Parquet files recursively from `folder`, using the table's declared schema."""
    return (
        _create_stream_reader(spark)
        .schema(table.schema)
        .parquet(folder, recursiveFileLookup=True)
    )


def read_workbook_stream(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Stream .xlsx files from each region's directory as (file_path, region, content).

    Checkpoints identify sources by position, so the regions are always sorted by name.
    """
    reader = (
        _create_stream_reader(spark).schema(_BINARY_FILE_SCHEMA).format("binaryFile")
    )
    return union_all(
        to_workbook_files(reader.load(folder, pathGlobFilter=WORKBOOK_GLOB), region)
        for region, folder in sorted(folders.items())
    )


def replay(job: StreamJob, data_dir: str, batches: int = 3) -> DataFrame:
    """Incrementally replay a job's source table from `data_dir` and return the job's result.

    Files already processed with the same size and modification time are skipped. The remaining
    rows are split into `batches` batches and written to `<job>/landing`; the job stops after each
    one and resumes from its checkpoint for the next. Every job ignores duplicate rows, so a
    rewritten file adds only its new rows and an interrupted replay is safe to rerun. As in any
    stream, later deletes from the source table are not propagated.
    """
    spark, path = job.spark, job.source.path(data_dir)
    manifest = AppendOnlyTable(spark, f"{job.path}/source_files", _FILE_VERSION_SCHEMA)
    processed_files = manifest.read()
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    new_files = (
        listing.select(*processed_files.columns).subtract(processed_files).toArrow()
    )
    if new_files.num_rows:
        # Spark needs the base path to discover partition columns from directory names.
        options = {"basePath": path} if Folder(spark, path).exists() else {}
        paths = (
            _GLOB_CHARACTER.sub(r"\\\g<0>", name)
            for name in new_files["path"].to_pylist()
        )
        df = spark.read.options(**options).parquet(*paths)
        _replay_in_batches(job, job.source.conform(df), batches)
        manifest.add(spark.createDataFrame(new_files), uuid.uuid4().hex)
    return job.read()


def _replay_in_batches(job: StreamJob, df: DataFrame, num_batches: int) -> None:
    landing = Folder(job.spark, f"{job.path}/landing")
    rows_per_file = min(math.ceil(df.count() / num_batches), _ROWS_PER_FILE)
    with landing.staging() as staging_dir:
        pending = Folder(job.spark, f"{staging_dir}/waiting")
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(pending.path)
        file_names = pending.names()
        for batch_idx in range(min(num_batches, len(file_names))):
            for name in file_names[batch_idx::num_batches]:
                landing.put(pending / name, name)
            job.catch_up(read_parquet_stream(job.spark, job.source, landing.path))


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=BYTES_PER_BATCH, maxFileAge=_UNLIMITED_FILE_AGE
    )
