"""Recipient engagement from the delivery log: digital reads and unread reminders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.functions import documents as doc
from outreach.functions.dates import timestamp_ntz_literal, on_or_before_mask
from outreach.functions.identifiers import with_clean_id, with_numeric_id
from outreach.periods import Period
from outreach.settings import Settings


def active_readers(inbox: DataFrame, settings: Settings, period: Period) -> DataFrame:
    """Return recipients with a digital read in the lookback window, and their `last_read_at`."""
    reads = with_clean_id(
        inbox.filter(doc.is_recent_read(settings, period)), "beneficiary_id"
    )
    return reads.groupBy("member_id").agg(F.max("read_at").alias("last_read_at"))


def unread_reminders(inbox: DataFrame, settings: Settings, period: Period) -> DataFrame:
    """Return the log rows for last month's unread reminders, with the recipient's `member_id`."""
    return with_clean_id(
        inbox.filter(doc.is_unread_reminder(settings, period)), "beneficiary_id"
    )


def get_unread_recipients(
    inbox: DataFrame, settings: Settings, period: Period
) -> DataFrame:
    """Return recipients who left last month's reminder unread, with an `unread_documents` count."""
    return (
        unread_reminders(inbox, settings, period)
        .groupBy("member_id")
        .agg(F.count_distinct("document_id").alias("unread_documents"))
    )


def deduplicate_documents(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per `document_id`, with the given columns.

    Log rows for the same document are exact duplicates, so a distinct on just the required columns
    is enough, and it drops duplicates before the shuffle.
    """
    return df.select("document_id", *columns).distinct()


def build_document_bitmaps(
    df: DataFrame, keys: dict[str, Column], **conditions: Column
) -> DataFrame:
    """Build a `documents` bitmap per group and `word` (a block of 64 consecutive document ids).

    Each condition gets a bitmap of its matching documents. Duplicates set the same bit, and document
    ids are assigned sequentially, so far fewer words than rows are shuffled.
    """
    bit = F.expr("shiftleft(1L, int(document_id & 63))")
    bits = {"documents": bit} | {
        name: F.when(condition, bit) for name, condition in conditions.items()
    }
    return (
        df.withColumns(keys)
        .groupBy(*keys, F.shiftright("document_id", 6).alias("word"))
        .agg(*(F.bit_or(value).alias(name) for name, value in bits.items()))
    )


def count_documents(
    df: DataFrame, keys: dict[str, Column], **conditions: Column
) -> DataFrame:
    """Compute exact distinct document counts per group, in total (`documents`) and per condition."""
    counts = (
        F.zeroifnull(F.sum(F.bit_count(name))).alias(name)
        for name in ("documents", *conditions)
    )
    return build_document_bitmaps(df, keys, **conditions).groupBy(*keys).agg(*counts)


def get_recipient_documents(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated documents that have a clean id, with that id as a numeric `member_id`."""
    return deduplicate_documents(
        with_numeric_id(df, "beneficiary_id"), "member_id", *columns
    )


def reads_by_run(
    inbox: DataFrame, settings: Settings, periods: Sequence[Period]
) -> DataFrame:
    """Return each read's `raw_id` and an `active_runs` bitmask of the runs it counts toward.

    Only reads before the run date count toward a run. `periods` must be consecutive months.
    """
    lookback_starts = [p.lookback_start for p in periods]
    run_dates = [p.run_date for p in periods]
    reads = inbox.filter(
        doc.is_recent_read(settings, periods[0])
        & (F.col("read_at") < timestamp_ntz_literal(run_dates[-1]))
    )
    read_date = F.to_date("read_at")
    run_mask = on_or_before_mask(read_date, lookback_starts) - on_or_before_mask(
        read_date, run_dates
    )
    return reads.select(
        F.col("beneficiary_id").alias("raw_id"), run_mask.alias("active_runs")
    )


def active_runs(
    inbox: DataFrame, settings: Settings, periods: Sequence[Period]
) -> DataFrame:
    """Return each recipient's `active_runs` bitmask of the runs where they are a digital reader."""
    reads = with_clean_id(reads_by_run(inbox, settings, periods), "raw_id")
    return reads.groupBy("member_id").agg(F.bit_or("active_runs").alias("active_runs"))


def unread_by_run(
    inbox: DataFrame, settings: Settings, periods: Sequence[Period]
) -> DataFrame:
    """Return each unread reminder's `raw_id` and an `unread_runs` bitmask of its follow-up run.

    A reminder read only after that run counts as unread. `periods` must be in chronological order.
    """
    received_at = F.col("received_at")
    reminders = inbox.filter(
        doc.is_notified_reminder(settings)
        & received_at.between(
            timestamp_ntz_literal(periods[0].data_start),
            timestamp_ntz_literal(periods[-1].data_end),
        )
    )
    run_index = F.coalesce(
        *(F.when(doc.is_in_data_month(p), i) for i, p in enumerate(periods))
    )
    run_date = F.get(
        F.array(*(timestamp_ntz_literal(p.run_date) for p in periods)), "run"
    )
    is_read_after_run = doc.is_read_before(doc.FAR_FUTURE_DATE) & (
        F.col("read_at") >= run_date
    )
    unread = reminders.withColumn("run", run_index).filter(
        F.col("run").isNotNull() & (doc.is_unread() | is_read_after_run)
    )
    return unread.selectExpr(
        "beneficiary_id AS raw_id", "shiftleft(1L, run) AS unread_runs"
    )
