"""Reconciliation of past mailing house exports against plans and the delivery log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outreach.functions import documents as doc
from outreach.functions.dates import month_index, month_start
from outreach.functions.identifiers import with_clean_id
from outreach.functions.logic import is_true, array_median
from outreach.operators import send_lists
from outreach.operators.engagement import deduplicate_documents
from outreach.operators.frames import prepare_lookup_table, union_all
from outreach.operators.routing import EBOX, PAPER
from outreach.operators.send_lists import LIST_KEY, SendList
from outreach.session import materialize
from outreach.settings import Settings

_MONTH_AND_ID = ["campaign_month", "member_id"]


def reconcile_exports(sent_lists: DataFrame, expected: Sequence[SendList]) -> DataFrame:
    """Report whether each expected list is `present`, with its row and distinct id counts."""
    sizes = send_lists.compute_list_sizes(
        send_lists.truncate_campaign_month(sent_lists)
    )
    return (
        send_lists.send_lists_to_df(sent_lists.sparkSession, expected)
        .join(sizes, LIST_KEY, "left")
        .select(
            *LIST_KEY,
            "file_name",
            F.isnotnull("row_count").alias("present"),
            *(F.zeroifnull(name).alias(name) for name in ("row_count", "id_count")),
        )
    )


def reconcile_deliveries(
    sent_lists: DataFrame, inbox: DataFrame, settings: Settings
) -> DataFrame:
    """Reconcile the digital send lists with the logged reminders by month and id.

    The outcome is "delivered", "not_notified", "missing" (listed but not sent) or "unlisted".
    """
    digital_entries = send_lists.get_valid_entries(
        sent_lists.filter(F.col("channel") == EBOX)
    ).select(*_MONTH_AND_ID, F.lit(True).alias("listed"))
    raw_reminders = inbox.filter(
        doc.is_from_campaign_org(settings) & doc.is_reminder(settings)
    )
    reminders = deduplicate_documents(
        with_clean_id(raw_reminders, "beneficiary_id")
        .withColumn("campaign_month", month_start("received_at"))
        .join(
            prepare_lookup_table(send_lists.get_sent_months(sent_lists)),
            "campaign_month",
            "left_semi",
        ),
        *_MONTH_AND_ID,
        doc.is_notified(settings).alias("notified"),
    )
    document_count = F.count("document_id")
    outcome = (
        F.when(F.count("listed") == 0, "unlisted")
        .when(document_count == 0, "missing")
        .when(F.bool_or("notified"), "delivered")
        .otherwise("not_notified")
    )
    return (
        union_all([digital_entries, reminders])
        .groupBy(*_MONTH_AND_ID)
        .agg(document_count.alias("documents"), outcome.alias("outcome"))
    )


def audit_follow_ups(
    sent_lists: DataFrame, inbox: DataFrame, settings: Settings
) -> DataFrame:
    """Count the ids `owed` a letter per past campaign, and how many got none, one or several."""
    data_end = F.col("campaign_month").cast("timestamp_ntz") - F.expr(
        "INTERVAL 1 SECOND"
    )
    unread = inbox.filter(doc.is_notified_reminder(settings) & doc.is_unread())
    expected_follow_ups = (
        with_clean_id(unread, "beneficiary_id")
        .withColumn("campaign_month", doc.follow_up_month())
        .filter(F.col("received_at") <= data_end)
        .select(*_MONTH_AND_ID, F.lit(True).alias("owed"))
    )
    letters = send_lists.get_valid_entries(sent_lists.filter(F.col("channel") == PAPER))
    region_count = F.col("regions")
    counts = (
        union_all([expected_follow_ups, letters])
        .groupBy(*_MONTH_AND_ID)
        .agg(
            F.bool_or("owed").alias("owed"), F.count_distinct("region").alias("regions")
        )
        .filter("owed")
        .groupBy("campaign_month")
        .agg(
            F.count("*").alias("owed"),
            F.count_if(region_count == 0).alias("missed"),
            F.count_if(region_count == 1).alias("followed_once"),
            F.count_if(region_count > 1).alias("followed_twice"),
        )
    )
    return (
        send_lists.get_sent_months(sent_lists)
        .join(counts, "campaign_month", "left")
        .fillna(0)
    )


def compute_contact_frequency(sent_lists: DataFrame) -> DataFrame:
    """Compute contact counts and the shortest gap between contact months for each member.

    After deduplication, a member has at most one row per sent list.
    """
    month_window = Window.partitionBy("member_id").orderBy("month")
    return (
        send_lists.get_valid_entries(sent_lists)
        .distinct()
        .repartition("member_id")
        .groupBy(*_MONTH_AND_ID)
        .agg(
            F.count("*").alias("sent"),
            F.count_if(F.col("channel") == PAPER).alias("letters"),
        )
        .withColumn("month", month_index("campaign_month"))
        .withColumns(
            {
                "in_12_months": F.sum("sent").over(month_window.rangeBetween(-11, 0)),
                "gap": F.col("month") - F.lag("month").over(month_window),
            }
        )
        .groupBy("member_id")
        .agg(
            F.sum("sent").alias("contacts"),
            F.sum("letters").alias("paper_contacts"),
            F.max("campaign_month").alias("last_month"),
            F.max("in_12_months").alias("peak_12_months"),
            F.min("gap").alias("shortest_gap"),
        )
    )


def detect_volume_drift(
    sent_lists: DataFrame, months: int = 6, tolerance: float = 0.25
) -> DataFrame:
    """Compare each list's size with its baseline (`usual`), the median of the preceding months.

    A list is `flagged` when its relative deviation exceeds `tolerance`, which suggests that it is
    missing, truncated or loaded twice.
    """
    sizes = materialize(
        send_lists.truncate_campaign_month(sent_lists).groupBy(*LIST_KEY).count()
    )
    first_month = F.min("campaign_month")
    last_month = F.max("campaign_month")
    all_months = sizes.agg(
        F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
    ).scalar()
    series = (
        sizes.select("region", "channel")
        .distinct()
        .withColumn("campaign_month", all_months)
        .withColumn("campaign_month", F.explode("campaign_month"))
        .join(sizes, LIST_KEY, "left")
        .select(*LIST_KEY, F.zeroifnull("count").alias("row_count"))
    )
    month_window = Window.partitionBy("region", "channel").orderBy("campaign_month")
    baseline = array_median(
        F.collect_list("row_count").over(month_window.rowsBetween(-months, -1))
    )
    exceeds_tolerance = (
        F.abs(F.col("row_count") - F.col("usual")) > F.col("usual") * tolerance
    )
    return series.withColumn("usual", baseline).withColumn(
        "flagged", is_true(exceeds_tolerance)
    )
