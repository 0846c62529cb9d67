"""Channel effectiveness reports based on recipient behaviour after each campaign."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outreach.functions import documents as doc
from outreach.functions.dates import (
    timestamp_ntz_literal,
    month_index,
    run_date_in_month,
)
from outreach.functions.identifiers import with_clean_id, with_numeric_id
from outreach.functions.logic import is_true
from outreach.operators import send_lists
from outreach.operators.engagement import get_recipient_documents
from outreach.operators.frames import union_all
from outreach.operators.routing import CHANNELS, EBOX, PAPER
from outreach.settings import Settings


def backtest_lookback(inbox: DataFrame, settings: Settings, today: date) -> DataFrame:
    """Compute the on-time read rate of digital reminders by months since the recipient's last read.

    `months_since_read` counts calendar months since the last digital read on an earlier day, and is
    null if there is none. Set the lookback where `read_rate` no longer justifies the postage saved.
    Reads and reminders are pre-aggregated by day, so window partitions hold at most one row per day.
    """
    window_closed = F.col("received_at") < timestamp_ntz_literal(
        today - timedelta(days=doc.READ_WINDOW_DAYS)
    )
    reminders = get_recipient_documents(
        inbox.filter(
            doc.is_notified_reminder(settings)
            & doc.is_digital(settings)
            & window_closed
        ),
        F.to_date("received_at").alias("day"),
        doc.is_read_within(doc.READ_WINDOW_DAYS).alias("in_time"),
    )
    reads = with_numeric_id(
        inbox.filter(doc.is_digital_read(settings)), "beneficiary_id"
    ).select(
        "member_id",
        F.to_date("read_at").alias("day"),
        F.to_date("read_at").alias("read_day"),
    )
    day_window = Window.partitionBy("member_id").orderBy("day")
    last_read = F.max("read_day").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_all([reminders, reads])
        .groupBy("member_id", "day")
        .agg(
            F.count("document_id").alias("reminders"),
            F.count_if("in_time").alias("read_in_time"),
            F.max("read_day").alias("read_day"),
        )
        .withColumn("months_since_read", month_index("day") - month_index(last_read))
        .filter("reminders > 0")
        .groupBy("months_since_read")
        .agg(*(F.sum(name).alias(name) for name in ("reminders", "read_in_time")))
        .withColumn("read_rate", F.col("read_in_time") / F.col("reminders"))
    )


def measure_follow_up_effect(
    sent_lists: DataFrame, inbox: DataFrame, settings: Settings, today: date
) -> DataFrame:
    """Compare late read rates with and without a follow-up letter for each past campaign.

    `recipients` counts people whose reminder from the previous month was still unread on the
    campaign's run date, when letters are selected. `late_readers` counts those who read one within
    the next READ_WINDOW_DAYS. A campaign is reported only after that window closes. Recipients who
    were not `lettered` form the control group, which is not randomised.
    """
    month = F.col("campaign_month")
    run_date = run_date_in_month(month, today)
    deadline = F.date_add(run_date, doc.READ_WINDOW_DAYS)
    read_since_run = doc.is_read_before(doc.FAR_FUTURE_DATE) & (
        F.col("read_at") >= run_date
    )
    unread_at_run = (
        inbox.filter(doc.is_notified_reminder(settings))
        .withColumn("campaign_month", doc.follow_up_month())
        .filter(doc.is_unread() | read_since_run)
    )
    read_late = is_true(read_since_run & (F.col("read_at") < deadline))
    follow_up_candidates = with_clean_id(unread_at_run, "beneficiary_id").select(
        month, "member_id", read_late.alias("read_late")
    )
    letters = send_lists.get_valid_entries(sent_lists.filter(F.col("channel") == PAPER))
    completed_months = send_lists.get_sent_months(sent_lists).filter(deadline <= today)
    return (
        union_all([follow_up_candidates, letters])
        .groupBy(month, "member_id")
        .agg(
            F.bool_or("read_late").alias("read_late"),
            (F.count("channel") > 0).alias("lettered"),
        )
        .filter("read_late IS NOT NULL")
        .groupBy(month, "lettered")
        .agg(
            F.count("*").alias("recipients"),
            F.count_if("read_late").alias("late_readers"),
        )
        .join(completed_months, "campaign_month", "left_semi")
        .withColumn("late_read_rate", F.col("late_readers") / F.col("recipients"))
    )


def count_channel_switches(sent_lists: DataFrame) -> DataFrame:
    """Count year-over-year channel transitions of repeat invitees per campaign and region.

    A letter in the month after a digital reminder from any region is a follow-up, not an
    invitation. A member on both lists in the same month counts as digital.
    """
    is_ebox = F.col("channel") == EBOX
    is_digital = F.col("now")
    was_digital = F.col("before")
    transitions = {
        "stayed_digital": was_digital & is_digital,
        "to_digital": ~was_digital & is_digital,
        "to_paper": was_digital & ~is_digital,
        "stayed_paper": ~was_digital & ~is_digital,
    }
    month_window = Window.partitionBy("member_id", "region").orderBy(
        month_index("campaign_month")
    )
    return (
        send_lists.get_valid_entries(
            sent_lists.filter(F.col("channel").isin(*CHANNELS))
        )
        .groupBy("campaign_month", "region", "member_id")
        .agg(F.bool_or(is_ebox).alias("now"))
        .withColumn(
            "invited", is_digital | ~send_lists.has_prior_month_digital(is_digital)
        )
        .filter("invited")
        .withColumn(
            "before", F.bool_or(is_digital).over(month_window.rangeBetween(-12, -12))
        )
        .dropna(subset="before")
        .groupBy("campaign_month", "region")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in transitions.items()
            )
        )
    )
