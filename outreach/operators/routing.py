"""Channel routing between the digital mailbox and paper.

Routing produces one *decision* row per region and id. Lists, counts and audits are all derived
from these rows, which keeps them consistent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outreach.functions import documents as doc
from outreach.functions.identifiers import with_clean_id
from outreach.functions.logic import is_true, labels_where, sum_where
from outreach.operators.frames import build_dimension_grid, union_all
from outreach.operators.targets import (
    entry_counts,
    filter_campaign_entries,
    with_cohort_flags,
)
from outreach.periods import Period
from outreach.settings import Settings

EBOX = "ebox"
PAPER = "paper"
CHANNELS = (EBOX, PAPER)

# Maps each per-region validation count to the decision flag it counts.
VALIDATION_FLAGS = {
    "base": "in_cohort",
    "opted_out": "opted_out",
    "ebox_send": EBOX,
    "paper_send": PAPER,
    "no_ebox": "no_ebox",
    "not_read": "not_read",
}
# Decision columns required by the send lists and validation counts.
RELEASE_COLUMNS = (
    "campaign_month",
    "region",
    "member_id",
    "entries",
    *VALIDATION_FLAGS.values(),
)


def mentions(
    population: DataFrame, inbox: DataFrame, settings: Settings, period: Period
) -> DataFrame:
    """Aggregate the target lists and the delivery log by member_id in a single shuffle.

    Returns `last_read_at` and counts of regional `entries`, `recent_reads` and `unread_reminders`,
    including duplicates. Rows without a clean id are grouped under a null member_id.
    """
    recipient_id = F.col("beneficiary_id").alias("raw_id")
    # Scan the log twice: each scan needs different columns, and the second needs only one month.
    reads = inbox.filter(doc.is_recent_read(settings, period)).select(
        recipient_id, "read_at"
    )
    unread = inbox.filter(doc.is_unread_reminder(settings, period)).select(
        recipient_id, "received_at"
    )
    combined = union_all([filter_campaign_entries(population, settings), reads, unread])
    return (
        with_clean_id(combined, "raw_id", keep_unusable=True)
        .groupBy("member_id")
        .agg(
            entry_counts(settings),
            F.count("read_at").alias("recent_reads"),
            F.count("received_at").alias("unread_reminders"),
            F.max("read_at").alias("last_read_at"),
        )
    )


def is_due(campaign_month: Column | date) -> Column:
    """Check whether the campaign month directly follows the member's birth month. Never null."""
    return F.col("birth_month").eqNullSafe(
        F.month(F.add_months(F.lit(campaign_month), -1))
    )


def decide(
    members: DataFrame, settings: Settings, campaign_month: Column | date
) -> DataFrame:
    """Build routing decisions from the `mentions` and `compute_member_eligibility` columns.

    Adds `campaign_month`, the flags from `with_cohort_flags` and `with_channel_flags`, and:

        invited     in the cohort and due
        not_read    gets a follow-up letter because last month's reminder is unread

    With follow-up scope "all", every region sends that letter, regardless of the recipient's
    eligibility or opt-out. With "cohort", a region sends it only to members of its own cohort.
    """
    in_scope = (
        F.isnotnull("member_id")
        if settings.follow_up_scope == "all"
        else F.col("in_cohort")
    )
    flagged_members = with_cohort_flags(members, settings).withColumns(
        {
            "campaign_month": F.lit(campaign_month),
            "invited": F.col("in_cohort") & is_due(campaign_month),
            "not_read": in_scope & is_true(F.col("unread_reminders") > 0),
        }
    )
    return with_channel_flags(flagged_members, F.col("recent_reads") > 0)


def with_channel_flags(df: DataFrame, is_digital_reader: Column) -> DataFrame:
    """Add the `ebox`, `no_ebox` and `paper` flags. Requires `invited` and `not_read` columns.

    A digital reader who left last month's reminder unread can be routed to both channels.
    """
    is_invited = F.col("invited")
    is_active = is_true(is_digital_reader)
    no_ebox = is_invited & ~is_active
    return df.withColumns(
        {
            EBOX: is_invited & is_active,
            "no_ebox": no_ebox,
            PAPER: no_ebox | F.col("not_read"),
        }
    )


def build_send_lists(decisions: DataFrame, *columns: Column | str) -> DataFrame:
    """Build the send lists, with one row per campaign_month, region, channel and member_id."""
    channels = labels_where({channel: F.col(channel) for channel in CHANNELS})
    return decisions.select(
        "campaign_month",
        "region",
        F.explode(channels).alias("channel"),
        "member_id",
        *columns,
    ).filter("channel IS NOT NULL")


def build_single_contact_lists(
    decisions: DataFrame, opt_out_ids: DataFrame
) -> DataFrame:
    """Build send lists that exclude `opt_out_ids` and contact each remaining member only once.

    Regions are ranked by whether they invite the member, then by cohort membership, then by name.
    Paper takes precedence over digital, since the member just left a digital reminder unread.
    """
    priority_window = Window.partitionBy("member_id").orderBy(
        F.desc("invited"), F.desc("in_cohort"), "region", F.col("channel") != PAPER
    )
    return (
        build_send_lists(decisions, "invited", "in_cohort")
        .join(opt_out_ids, "member_id", "left_anti")
        .withColumn("choice", F.row_number().over(priority_window))
        .filter("choice = 1")
        .select("campaign_month", "region", "channel", "member_id")
    )


def compute_validation_counts(
    decisions: DataFrame, settings: Settings, *extra_aggs: Column
) -> DataFrame:
    """Compute each region's six counts for operator review, `rejected_targets` and `extra_aggs`.

    `opted_out` is counted before any post-merge province filter, so a region that filters after
    merging counts the opt-outs on its lists from all provinces.
    """
    regions = build_dimension_grid(
        decisions.sparkSession, "region string", settings.region_names
    )
    return (
        union_all([decisions, regions])
        .groupBy("region")
        .agg(
            *(F.count_if(flag).alias(name) for name, flag in VALIDATION_FLAGS.items()),
            sum_where(F.isnull("member_id"), "entries").alias("rejected_targets"),
            *extra_aggs,
        )
    )
