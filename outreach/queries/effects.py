"""Queries that evaluate the effectiveness of the channel routing rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outreach.queries.run import SAMPLE_RUN, RunConfig
from outreach.reports import effects
from outreach.sources.tables import INBOX, SENT_LISTS


def lookback_rule_backtest(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Backtest the lookback rule by comparing reminder read rates by time since the last read.

    Returns one row per months_since_read (null if there is no prior read), with reminders,
    read_in_time and read_rate.
    """
    return effects.backtest_lookback(
        INBOX.read(spark, data_dir), run.settings, run.run_date
    )


def follow_up_effect(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Compare late read rates for unread reminders with and without a follow-up letter.

    Returns one row per campaign_month and lettered flag, with recipients, late_readers and
    late_read_rate.
    """
    sent_df = SENT_LISTS.read(spark, data_dir)
    inbox_df = INBOX.read(spark, data_dir)
    return effects.measure_follow_up_effect(
        sent_df, inbox_df, run.settings, run.run_date
    )


def channel_switches(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Count transitions between paper and digital across consecutive annual invitations.

    Returns one row per campaign_month and region, with stayed_digital, to_digital, to_paper and
    stayed_paper.
    """
    return effects.count_channel_switches(SENT_LISTS.read(spark, data_dir))
