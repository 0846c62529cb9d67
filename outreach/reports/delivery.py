"""Document delivery reports: notifications, read rates and recipient status."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outreach.functions import documents as doc
from outreach.functions.dates import timestamp_ntz_literal, month_start, to_ymd
from outreach.functions.identifiers import with_numeric_id, with_id_text
from outreach.functions.logic import is_true
from outreach.operators.eligibility import is_invited_class
from outreach.operators.engagement import count_documents, get_recipient_documents
from outreach.operators.ordered import as_of_join, cumulative_window
from outreach.session import materialize
from outreach.settings import Settings


def get_status_at_receipt(
    inbox: DataFrame, members: DataFrame, settings: Settings
) -> DataFrame:
    """Join each reminder to the affiliation record in effect on its receipt date.

    `affiliated` is false for reminders sent to former members or non-members.
    """
    is_dated_reminder = (
        doc.is_from_campaign_org(settings)
        & doc.is_reminder(settings)
        & F.isnotnull("received_at")
    )
    reminders = get_recipient_documents(
        inbox.filter(is_dated_reminder), to_ymd("received_at").alias("day")
    )
    is_eligible = F.col("status").isin(settings.affiliated_statuses) & is_invited_class(
        settings
    )
    record = F.struct(
        "row_seq", "status", F.when(is_eligible, F.col("end_ymd")).alias("through")
    )
    member_versions = (
        with_numeric_id(members.filter(F.isnotnull("status_ymd")), "member_id")
        .groupBy("member_id", F.col("status_ymd").alias("day"))
        .agg(F.max_by(record, "row_seq").alias("record"))
    )
    joined = as_of_join(
        materialize(reminders), member_versions, "member_id", "day", "record"
    )
    return with_id_text(joined).select(
        "document_id",
        "member_id",
        "record.row_seq",
        "record.status",
        is_true(F.col("record.through") >= F.col("day")).alias("affiliated"),
    )


def compute_read_rates(inbox: DataFrame, settings: Settings) -> DataFrame:
    """Compute notification counts, read counts and read rate by month and digital document kind."""
    counts = count_documents(
        inbox.filter(doc.is_digital(settings) & F.isnotnull("received_at")),
        {"received_month": month_start("received_at"), "kind": doc.document_kind()},
        notified=doc.is_notified(settings),
        read_documents=doc.is_read(),
        read_in_7_days=doc.is_read_within(7),
        read_in_30_days=doc.is_read_within(30),
    )
    return counts.withColumn("read_rate", F.col("read_documents") / F.col("documents"))


def compute_read_delay_curve(
    inbox: DataFrame, settings: Settings, cutoff: date
) -> DataFrame:
    """Estimate the share of notified reminders still unread after each full day (Kaplan-Meier).

    Reminders not read before the cutoff are right-censored at the cutoff. The unpartitioned
    windows process only one row per day of delay.
    """
    observed_reminders = inbox.filter(
        doc.is_notified_reminder(settings)
        & (F.col("received_at") < timestamp_ntz_literal(cutoff))
        & (doc.is_unread() | doc.has_valid_read_time())
    )
    was_read = doc.is_read_before(cutoff)
    duration = F.when(was_read, F.col("read_at")).otherwise(
        timestamp_ntz_literal(cutoff)
    ) - F.col("received_at")
    group_keys = {"delay_days": F.extract(F.lit("DAY"), duration)}
    conditional_survival = 1 - F.col("read_documents") / F.col("at_risk")
    return (
        count_documents(observed_reminders, group_keys, read_documents=was_read)
        .withColumn(
            "at_risk",
            F.sum("documents").over(cumulative_window([], F.desc("delay_days"))),
        )
        .filter("read_documents > 0")
        .withColumn(
            "unread_share",
            F.product(conditional_survival).over(cumulative_window([], "delay_days")),
        )
        .select("delay_days", "at_risk", "read_documents", "unread_share")
    )


def detect_failure_spikes(
    inbox: DataFrame,
    settings: Settings,
    lookback_days: int = 28,
    spike_factor: int = 3,
    min_failed: int = 5,
) -> DataFrame:
    """Count daily notification failures, flagging a `spike` when the rate far exceeds the baseline.

    Spikes matter because a reminder whose notification failed gets no paper follow-up. The baseline
    uses an unpartitioned trailing window, which processes only one row per day.
    """
    is_failed = F.col("notify_status") == settings.failed_status
    daily_counts = count_documents(
        inbox.filter(doc.is_from_campaign_org(settings) & F.isnotnull("received_at")),
        {"received_day": F.to_date("received_at")},
        failed=is_failed,
        failed_reminders=is_failed & doc.is_unread() & doc.is_reminder(settings),
    )
    baseline_window = Window.orderBy(F.unix_date("received_day")).rangeBetween(
        -lookback_days, -1
    )
    baseline_failed, baseline_documents = (
        F.sum(name).over(baseline_window) for name in ("failed", "documents")
    )
    # Compare the rates by cross-multiplying as decimals to avoid rounding and overflow.
    daily_failed, daily_documents = (
        F.col(name).cast("decimal(18, 0)") for name in ("failed", "documents")
    )
    exceeds_threshold = daily_failed * baseline_documents > daily_documents * (
        baseline_failed * spike_factor
    )
    return daily_counts.withColumns(
        {
            "usual_rate": baseline_failed / baseline_documents,
            "spike": is_true((F.col("failed") >= min_failed) & exceeds_threshold),
        }
    )
