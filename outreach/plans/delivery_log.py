"""Persist the delivery log as a validated archive or as a table updated from the change feed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.functions import documents as doc
from outreach.functions.dates import month_start
from outreach.functions.identifiers import with_clean_id
from outreach.functions.logic import is_true
from outreach.operators.changes import (
    to_log_rows,
    get_latest_per_document,
    nullify_sentinel_read_at,
)
from outreach.operators.frames import union_all
from outreach.operators.ordered import deduplicate_and_sort, deduplicate_hot_keys
from outreach.session import ScratchTables, run_concurrently
from outreach.settings import SettingsError
from outreach.sinks.batches import RangePartitionedTable
from outreach.sinks.folder import Folder
from outreach.sources.tables import INBOX

LOADED = "loaded"
_TIME_ORDER = ("received_at", "document_id")


def load_archive(inbox: DataFrame, output: str) -> DataFrame:
    """Append new documents to `archive`, partitioned by month, or to `quarantine` if invalid.

    Quarantined rows record their validation error. Documents already in either table are skipped,
    so the load is idempotent and resumable. Returns all stored documents from both tables.
    """
    spark = inbox.sparkSession
    folder = Folder(spark, output)
    validated_df = _validate_log_rows(deduplicate_hot_keys(inbox, "document_id"))

    def read_existing_tables() -> list[DataFrame]:
        names = filter(folder.has, ("archive", "quarantine"))
        return [
            spark.read.schema(validated_df.schema).parquet(folder / name)
            for name in names
        ]

    with ScratchTables(spark) as scratch:
        existing_dfs = read_existing_tables()
        new_df = (
            scratch.store(filter_new_documents(validated_df, union_all(existing_dfs)))
            if existing_dfs
            else validated_df
        )
        # Sort by time so each task writes to one or two month partitions, avoiding small files.
        valid_df = deduplicate_and_sort(
            new_df.filter(F.col("outcome") == LOADED), *_TIME_ORDER
        )
        invalid_df = new_df.filter(F.col("outcome") != LOADED).distinct()
        run_concurrently(
            spark,
            lambda: valid_df.write.parquet(
                folder / "archive", "append", partitionBy="received_month"
            ),
            lambda: invalid_df.write.parquet(folder / "quarantine", "append"),
        )
    return union_all(read_existing_tables())


def filter_new_documents(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the incoming rows whose document is not yet stored.

    A document's month never changes, so the scan is pruned to the months in the incoming data.
    """
    month = F.col("received_month")
    months = [row[0] for row in incoming_df.select(month).dropna().distinct().collect()]
    pruned_df = existing_df.filter(month.isin(months) | month.isNull())
    return incoming_df.join(pruned_df, "document_id", "left_anti")


def _validate_log_rows(df: DataFrame) -> DataFrame:
    """Add `member_id`, `received_month` and `outcome` (the first validation error, or LOADED)."""
    outcome = (
        F.when(F.isnull("member_id"), "bad_id")
        .when(F.isnull("received_at"), "no_received_at")
        .when(~is_true(doc.is_read() | doc.is_unread()), "bad_flag")
        .when(doc.is_read() & ~is_true(doc.has_valid_read_time()), "bad_read_at")
        .otherwise(LOADED)
    )
    return with_clean_id(df, "beneficiary_id", keep_unusable=True).withColumns(
        {"received_month": month_start("received_at"), "outcome": outcome}
    )


class StoredLog:
    """A copy of the delivery log, loaded once and then updated incrementally from the change feed.

    A merge writes only the changed documents, as one atomic batch. Deletes are kept as tombstones,
    so a late-arriving older change cannot restore a deleted document. Unchanged document id ranges
    are never shuffled or rewritten.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        schema = f"{INBOX.schema}, change_seq bigint, deleted boolean"
        self._table = RangePartitionedTable(
            spark, path, schema, key="document_id", order="received_at"
        )

    def fill(self, inbox: DataFrame) -> None:
        """Run the initial load if the table does not exist, sorted so that scans can skip months."""
        if not self._table.exists():
            self._table.fill(
                nullify_sentinel_read_at(deduplicate_hot_keys(inbox, "document_id"))
            )

    def merge(self, changes: DataFrame) -> None:
        """Apply inserts, updates and deletes, ignoring duplicate and stale changes."""
        latest_changes = get_latest_per_document(
            nullify_sentinel_read_at(to_log_rows(changes))
        )
        applied_seqs = (
            self._table.read()
            .filter("change_seq IS NOT NULL")
            .select("document_id", F.col("change_seq").alias("applied_seq"))
        )
        pending_changes = latest_changes.join(
            applied_seqs, "document_id", "left"
        ).filter("applied_seq IS NULL OR change_seq > applied_seq")
        batch = pending_changes.drop("applied_seq").withColumnRenamed(
            "removed", "deleted"
        )
        self._table.add(batch, label=uuid.uuid4().hex)

    def compact(self) -> None:
        """Compact the merged changes into the base table. Call this before a series of reads."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the current log, one row per document."""
        if not self._table.exists():
            raise SettingsError(f"{self._path} holds no delivery log")
        return self._table.read().filter(~is_true("deleted")).select(*INBOX.columns)
