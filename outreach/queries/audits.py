"""Audit queries for the current and historical send lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outreach.operators.send_lists import get_expected_lists
from outreach.queries.run import SAMPLE_RUN, RunConfig
from outreach.reports import audits, history
from outreach.sources.tables import INBOX, INBOX_CHANGES, SENT_LISTS


def target_decision_trace(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Explain why each id on the target lists was or was not invited.

    One row per region and member_id. `outcome` is the first rule that excluded the id, or otherwise
    its channel. `follow_up` marks ids that get a follow-up letter regardless of the outcome.
    """
    return audits.build_decision_trace(run.campaign(spark, data_dir))


def opt_out_breach_audit(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Find the rows in this month's send lists that violate an opt-out.

    One row per region, channel and member_id. The `cause` is either a follow-up letter or an
    opt-out whose id is in a format that the campaign does not match.
    """
    return audits.find_opt_out_breaches(run.campaign(spark, data_dir))


def double_send_audit(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Find the members who appear on more than one of this month's send lists.

    One row per member_id, with list_count, a flag for each list, and the home_region.
    """
    return audits.find_double_sends(run.campaign(spark, data_dir))


def send_list_review_sample(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Draw a reproducible random sample of 50 ids from each of the month's lists for manual review.

    One row per region, channel and member_id, with the list_size and the sampling weight for
    extrapolating findings to the full list.
    """
    return audits.draw_review_sample(
        run.campaign(spark, data_dir).send_lists, size=50, seed=1
    )


def send_list_corrections(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Compute corrections for the mailing house when the log changes after the lists were sent.

    One row per region, channel and member_id, with the correction "add" or "remove".
    """
    changes = INBOX_CHANGES.read(spark, data_dir)
    return audits.compute_list_corrections(run.campaign(spark, data_dir), changes)


def export_reconciliation(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Check the sent list history for missing exports in this month and the previous two years.

    One row per expected campaign_month, region and channel, with its file_name, whether it is
    present, and its row_count and id_count.
    """
    months = [period.campaign_month for period in run.period.series(-24, 0)]
    expected_lists = get_expected_lists(months, run.settings.region_names)
    return history.reconcile_exports(SENT_LISTS.read(spark, data_dir), expected_lists)


def ebox_delivery_reconciliation(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Reconcile past months' ebox lists against the reminders in the delivery log.

    One row per campaign_month and member_id in either source, with its document count and outcome:
    delivered, not_notified, missing or unlisted.
    """
    sent_lists = SENT_LISTS.read(spark, data_dir)
    inbox = INBOX.read(spark, data_dir)
    return history.reconcile_deliveries(sent_lists, inbox, run.settings)


def paper_followup_audit(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Check whether past campaigns sent the required follow-up letters.

    One row per campaign_month, with the number of ids owed a letter, split into missed,
    followed_once and followed_twice.
    """
    sent_lists = SENT_LISTS.read(spark, data_dir)
    inbox = INBOX.read(spark, data_dir)
    return history.audit_follow_ups(sent_lists, inbox, run.settings)


def contact_frequency(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Summarize each member's mailing history to find those who are contacted too often.

    One row per member_id, with contacts, paper_contacts, last_month, peak_12_months and the
    shortest_gap in months.
    """
    return history.compute_contact_frequency(SENT_LISTS.read(spark, data_dir))


def list_volume_drift(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Flag past lists with anomalous row counts, which suggest a failed or duplicate export.

    One row per campaign_month, region and channel, with its row_count, the median over the previous
    six months (`usual`), and whether it is flagged.
    """
    return history.detect_volume_drift(SENT_LISTS.read(spark, data_dir))
