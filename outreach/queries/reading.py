"""Exact and approximate delivery and read statistics from the delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outreach.queries.run import SAMPLE_RUN, RunConfig
from outreach.reports import delivery, estimates, readers
from outreach.sinks.tables import write_table
from outreach.sources.tables import INBOX, MEMBERS, POPULATION


def reminder_status_at_receipt(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Look up member status as of each reminder's receipt date to find mail sent to former members.

    Returns one row per document_id with member_id, the row_seq and status of the record in effect
    on that date, and an affiliated flag.
    """
    inbox = INBOX.read(spark, data_dir)
    members = MEMBERS.read(spark, data_dir)
    return delivery.get_status_at_receipt(inbox, members, run.settings)


def document_read_rates(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Compare the read rates of reminders and the sender's other digital documents.

    Returns one row per received_month and kind with read_rate and document counts: total, notified,
    read, and read within 7 and 30 days.
    """
    return delivery.compute_read_rates(INBOX.read(spark, data_dir), run.settings)


def read_delay_curve(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Compute the survival curve of unread reminders to help time paper follow-ups.

    Returns one row per delay_days with the number of reminders at_risk, that day's read_documents
    and the remaining unread_share.
    """
    return delivery.compute_read_delay_curve(
        INBOX.read(spark, data_dir), run.settings, run.run_date
    )


def notification_failure_spikes(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Detect notification service outages, which cause members to miss reminders.

    Returns one row per received_day with documents, failed, failed_reminders, usual_rate (the
    failure rate over the previous four weeks) and a spike flag.
    """
    return delivery.detect_failure_spikes(INBOX.read(spark, data_dir), run.settings)


def member_engagement_profile(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Summarise each recipient's digital mailbox activity.

    Returns one row per member_id with documents, read_documents, reminders, first_received_at,
    last_read_at and the exact median_delay_hours.
    """
    return readers.build_engagement_profiles(INBOX.read(spark, data_dir), run.settings)


def unread_streaks(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Find streaks of consecutive unread documents to identify lapsed readers.

    Returns one row per member_id with the number of streaks, the length and start of the longest
    (longest, longest_start) and the length of the current streak (ongoing).
    """
    return readers.compute_unread_streaks(INBOX.read(spark, data_dir), run.settings)


def active_reader_trend(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Count active digital readers across three years of monthly runs.

    Returns one row per run_date with the exact number of active readers and the numbers gained and
    lost since the previous run.
    """
    return readers.compute_readership_trend(
        INBOX.read(spark, data_dir), run.settings, run.period
    )


def approx_active_reader_trend(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Estimate each sender's distinct readers over time, trading about 1% error for lower cost.

    Writes one sketch per org and month to `reader_sketches`, then merges them to return one row per
    org and window_end with the estimated readers.
    """
    sketches = estimates.build_monthly_reader_sketches(
        INBOX.read(spark, data_dir), run.settings
    )
    stored_sketches = write_table(
        sketches, run.folder(spark, "sketches"), "reader_sketches"
    )
    return estimates.estimate_rolling_readership(stored_sketches, run.period)


def approx_read_delay_quantiles(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Estimate the median and tail read delays of digital documents.

    Returns one row per kind with documents, p50_seconds, p90_seconds and p99_seconds.
    """
    return estimates.estimate_read_delay_quantiles(
        INBOX.read(spark, data_dir), run.settings
    )


def approx_heavy_recipients(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Find heavy hitters (at least 0.1% of log rows), the shared mailboxes that skew averages.

    Returns one row per member_id with its estimated_rows and the log's total_rows.
    """
    return estimates.find_heavy_hitters(INBOX.read(spark, data_dir))


def approx_list_digital_reach(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Estimate how many members of each target list can be reached digitally.

    Returns one row per region and source_file with estimated counts of listed and reachable ids.
    """
    population = POPULATION.read(spark, data_dir)
    inbox = INBOX.read(spark, data_dir)
    return estimates.estimate_list_digital_reach(
        population, inbox, run.settings, run.period
    )
