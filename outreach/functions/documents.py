"""Predicates and derived columns for the delivery log. Codes match exactly; nulls never match."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from outreach.functions.dates import timestamp_ntz_literal, month_start
from outreach.periods import Period
from outreach.settings import Settings

# The log uses a date in year 9999 as a sentinel for a missing read timestamp.
FAR_FUTURE_DATE = date(9999, 1, 1)
# A reminder counts as successful if it is read within this many days.
READ_WINDOW_DAYS = 30


def is_from_campaign_org(settings: Settings) -> Column:
    return F.col("org") == settings.org


def is_digital(settings: Settings) -> Column:
    """Match documents sent by the campaign's org to the digital mailbox."""
    return is_from_campaign_org(settings) & (
        F.col("channel") == settings.digital_channel
    )


def is_reminder(settings: Settings) -> Column:
    """Match documents whose name starts with the reminder prefix, regardless of sender."""
    return F.col("doc_name").startswith(settings.reminder_prefix)


def is_notified(settings: Settings) -> Column:
    return F.col("notify_status") == settings.notified_status


def is_notified_reminder(settings: Settings) -> Column:
    """Match this campaign's reminders whose recipient was notified, on any channel."""
    return (
        is_from_campaign_org(settings) & is_reminder(settings) & is_notified(settings)
    )


def is_read() -> Column:
    return F.col("is_read") == 1


def is_unread() -> Column:
    return F.col("is_read") == 0


def is_read_before(cutoff_date: date) -> Column:
    return is_read() & (F.col("read_at") < timestamp_ntz_literal(cutoff_date))


def is_digital_read(settings: Settings) -> Column:
    """Match digital documents of any kind that were read and have a known read timestamp."""
    return is_digital(settings) & is_read_before(FAR_FUTURE_DATE)


def is_recent_read(settings: Settings, period: Period) -> Column:
    """Match digital reads since the lookback start, which qualify a recipient as a digital reader.

    Reads after the run date also count.
    """
    return is_digital_read(settings) & (
        F.col("read_at") >= timestamp_ntz_literal(period.lookback_start)
    )


def is_in_data_month(period: Period) -> Column:
    return F.col("received_at").between(
        timestamp_ntz_literal(period.data_start), timestamp_ntz_literal(period.data_end)
    )


def is_unread_reminder(settings: Settings, period: Period) -> Column:
    """Match last month's notified reminders that are still unread and need a follow-up letter."""
    return is_notified_reminder(settings) & is_unread() & is_in_data_month(period)


def follow_up_month() -> Column:
    """Return the campaign month after delivery, when an unread document triggers a letter."""
    return F.add_months(month_start("received_at"), 1)


def has_valid_read_time() -> Column:
    """Match reads with a known timestamp at or after delivery, so the read delay is defined."""
    return is_read_before(FAR_FUTURE_DATE) & (F.col("read_at") >= F.col("received_at"))


def read_delay_seconds() -> Column:
    """Return the exact delay from delivery to read in seconds, including fractional seconds."""
    return (F.col("read_at") - F.col("received_at")).cast("decimal(18, 6)")


def is_read_within(days: int) -> Column:
    """Match documents read between delivery and `days` * 24 hours later, inclusive."""
    deadline = F.col("received_at") + F.expr(f"INTERVAL {days:d} DAYS")
    return is_read() & F.col("read_at").between(F.col("received_at"), deadline)


def document_kind() -> Column:
    """Return the document name up to the first underscore, or '' if the name is null."""
    return F.coalesce(F.substring_index("doc_name", "_", 1), F.lit(""))
