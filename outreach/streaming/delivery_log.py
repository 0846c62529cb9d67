"""Streaming jobs over the delivery log: daily counts, latest reads and the follow-up queue."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.functions import documents as doc
from outreach.functions.dates import timestamp_ntz_literal
from outreach.functions.identifiers import clean_id, with_clean_id
from outreach.functions.logic import is_true
from outreach.operators.changes import to_log_rows, get_latest_per_document
from outreach.operators.engagement import active_readers, build_document_bitmaps
from outreach.operators.frames import union_all
from outreach.periods import Period
from outreach.session import run_concurrently
from outreach.settings import Settings, SettingsError
from outreach.sinks.batches import AppendOnlyTable, KeyedTable
from outreach.sources.tables import INBOX, INBOX_CHANGES
from outreach.streaming.job import StreamJob


class DeliveryCounts(StreamJob):
    """Count documents per day and sender, handling late and duplicate log rows.

    Documents missing a date or sender go to `quarantine`. Counted documents are tracked in a
    bitmap for deduplication, and each batch writes only the days that it changes.
    """

    source = INBOX
    _KEY = ("received_day", "org")
    _COUNTS = ("documents", "notified", "reminders")

    def __init__(self, spark: SparkSession, path: str, settings: Settings) -> None:
        super().__init__(spark, path)
        self._settings = settings
        count_fields = ", ".join(f"{name} bigint" for name in self._COUNTS)
        schema = f"received_day date, org string, {count_fields}"
        self._counts = KeyedTable(spark, f"{path}/counts", schema, self._KEY)
        self._seen = AppendOnlyTable(
            spark, f"{path}/seen", "word bigint, documents bigint"
        )
        self.quarantine = AppendOnlyTable(spark, f"{path}/quarantine", INBOX.schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn(
            "usable", F.isnotnull("received_at") & F.isnotnull("org")
        )

    def store(self, batch: DataFrame, batch_label: str) -> None:
        invalid_rows = batch.filter("NOT usable").drop("usable").distinct()
        run_concurrently(
            self.spark,
            partial(self._count, batch.filter("usable"), batch_label),
            partial(
                self.quarantine.add_new, invalid_rows, batch_label, ["document_id"]
            ),
        )

    def read(self) -> DataFrame:
        return self._counts.read()

    def _count(self, df: DataFrame, batch_label: str) -> None:
        batch_bitmaps = build_document_bitmaps(
            df,
            {"received_day": F.to_date("received_at"), "org": F.col("org")},
            notified=doc.is_notified(self._settings),
            reminders=doc.is_reminder(self._settings),
        )
        with self.held(batch_bitmaps) as bitmaps:
            new_bitmaps = self._unseen(bitmaps)
            increments = new_bitmaps.withColumns(
                {name: F.bit_count(name) for name in self._COUNTS}
            )
            totals = (
                union_all([increments, self._counts.read()])
                .groupBy(*self._KEY)
                .agg(
                    F.count("word"),
                    *(F.zeroifnull(F.sum(name)) for name in self._COUNTS),
                )
                .toDF(*self._KEY, "changes", *self._COUNTS)
            )
            # Write counts first: if the job stops between writes, that table skips the retry.
            self._counts.add(totals.filter("changes > 0").drop("changes"), batch_label)
            self._seen.add(new_bitmaps.select("word", "documents"), batch_label)

    def _unseen(self, bitmaps: DataFrame) -> DataFrame:
        """Clear the bits of documents that have already been counted."""
        in_range = F.col("word").between(
            *bitmaps.agg(F.min("word"), F.max("word")).first()
        )
        seen = self._seen.read().filter(in_range).join(bitmaps, "word", "left_semi")
        seen = seen.groupBy("word").agg(F.bit_or("documents").alias("seen"))
        unseen_mask = F.bitwise_not(F.zeroifnull("seen"))
        return (
            bitmaps.join(seen, "word", "left")
            .withColumns(
                {name: F.col(name).bitwiseAND(unseen_mask) for name in self._COUNTS}
            )
            .filter("documents != 0")
        )


class LatestReads(StreamJob):
    """Track each recipient's first and last digital read, so monthly runs avoid a full log scan."""

    source = INBOX
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings, period: Period
    ) -> None:
        super().__init__(spark, path)
        self._settings = settings
        self._period = period
        schema = (
            "member_id string, first_read_at timestamp_ntz, last_read_at timestamp_ntz"
        )
        self._readers = KeyedTable(spark, f"{path}/readers", schema, ["member_id"])

    def transform(self, stream: DataFrame) -> DataFrame:
        reads = with_clean_id(
            stream.filter(doc.is_digital_read(self._settings)), "beneficiary_id"
        )
        return reads.groupBy("member_id").agg(
            F.min("read_at").alias("first_read_at"),
            F.max("read_at").alias("last_read_at"),
        )

    def store(self, batch: DataFrame, batch_label: str) -> None:
        self._readers.add(batch, batch_label)

    def read(self) -> DataFrame:
        """Return all readers, with an `active` flag for the job's period."""
        is_recent = F.col("last_read_at") >= timestamp_ntz_literal(
            self._period.lookback_start
        )
        return self._readers.read().withColumn("active", is_recent)

    def condense(self, inbox: DataFrame) -> DataFrame:
        """Return a compacted log that yields the same send lists as `inbox` for the job's period.

        It combines each reader's last read from this table with last month's unread reminders from
        `inbox`, so a monthly run scans one month of the log instead of the full lookback window.

        A stale table would route readers to paper, so SettingsError is raised if it is missing any
        read of a document delivered since the start of last month.
        """
        if not self._readers.exists():
            raise SettingsError(f"{self.path} holds no reader table")
        recent = inbox.filter(
            F.col("received_at") >= timestamp_ntz_literal(self._period.data_start)
        )
        logged = active_readers(recent, self._settings, self._period).toDF(
            "member_id", "logged_at"
        )
        joined = logged.join(self._readers.read(), "member_id", "left")
        if stale_count := joined.filter(
            "last_read_at IS NULL OR last_read_at < logged_at"
        ).count():
            raise SettingsError(
                f"{self.path} is behind the log for {stale_count} readers"
            )
        last_reads = self._readers.read().select(
            F.col("member_id").alias("beneficiary_id"),
            F.lit(self._settings.org).alias("org"),
            F.lit(1).alias("is_read"),
            F.lit(self._settings.digital_channel).alias("channel"),
            F.col("last_read_at").alias("read_at"),
        )
        unread = inbox.filter(doc.is_unread_reminder(self._settings, self._period))
        # A literal flag lets the optimizer prune this branch when filtering for reads.
        return union_all([unread.withColumn("is_read", F.lit(0)), last_reads])


class FollowUpQueue(StreamJob):
    """Maintain the queue of reminders awaiting a paper follow-up from the log's change feed.

    The state holds the latest change per document, including deletes, so an older change that
    arrives out of order has no effect.
    """

    source = INBOX_CHANGES
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, settings: Settings) -> None:
        super().__init__(spark, path)
        self._settings = settings
        schema = "document_id bigint, member_id string, followup_month date"
        self._queue = KeyedTable(spark, f"{path}/queue", schema, ["document_id"])

    def fill(self, inbox: DataFrame) -> None:
        """Bootstrap a new queue from the log, before the first change is processed."""
        pending = inbox.filter(self._awaits_letter()).select(*self._entry())
        self._queue.fill(pending.dropna().distinct())

    def transform(self, stream: DataFrame) -> DataFrame:
        removed = F.col("removed") | ~is_true(self._awaits_letter())
        entries = to_log_rows(stream).select(
            *self._entry(), "change_seq", removed.alias("removed")
        )
        return get_latest_per_document(entries).withColumn(
            "removed", F.col("removed") | F.isnull("member_id")
        )

    def store(self, batch: DataFrame, batch_label: str) -> None:
        self._queue.add(batch, batch_label)

    def read(self) -> DataFrame:
        return self._queue.read()

    def _awaits_letter(self) -> Column:
        is_unread_reminder = doc.is_notified_reminder(self._settings) & doc.is_unread()
        return is_unread_reminder & F.isnotnull("received_at")

    @staticmethod
    def _entry() -> list[Column]:
        return [
            F.col("document_id"),
            clean_id(F.col("beneficiary_id")).alias("member_id"),
            doc.follow_up_month().alias("followup_month"),
        ]
