"""Queries that report which members the campaign rules exclude or fail to exclude."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outreach.queries.run import SAMPLE_RUN, RunConfig
from outreach.reports import exclusions
from outreach.sources.tables import COVERAGE, INBOX, MEMBERS, SENT_LISTS, SIGNALS


def eligibility_rule_impact(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Count the records each eligibility rule excludes, to help decide whether to relax it.

    Returns one row per region and rule, with counts of the region's `records`, those that fail the
    rule (`failing`), and those that fail only that rule (`failing_alone`).
    """
    input_dfs = (table.read(spark, data_dir) for table in (MEMBERS, COVERAGE, SIGNALS))
    return exclusions.measure_rule_impact(*input_dfs, run.settings, run.period)


def coverage_code_profile(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Profile coverage codes to find malformed values that are accidentally accepted or rejected.

    Returns one row per coverage_code, with verdict, a well_formed flag, row_count and the distinct
    member count (`members`).
    """
    return exclusions.profile_coverage_codes(
        COVERAGE.read(spark, data_dir), run.settings
    )


def log_code_near_misses(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Find recipients whose channel would change if log codes were normalized before matching.

    Returns one row per member_id, flagged as missed_reader, missed_follow_up or both.
    """
    return exclusions.find_code_near_misses(
        INBOX.read(spark, data_dir), run.settings, run.period
    )


def unnotified_recipients(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Find recipients who were not notified of last month's reminder and so get no follow-up letter.

    Returns one row per member_id, with the reminders count and last_received_at.
    """
    return exclusions.find_unnotified_recipients(
        INBOX.read(spark, data_dir), run.settings, run.period
    )


def unrecognised_opt_outs(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Find opted-out members who will still be invited because of an id format mismatch.

    Returns one row per region and member_id, with birth_month, which sets the deadline for a fix.
    """
    return exclusions.find_unrecognised_opt_outs(run.campaign(spark, data_dir))


def uninvited_members(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Find cohort members who have not been invited in the past year.

    Returns one row per region and member_id, with birth_month, the most recent contact month
    (`last_month`) and a never_due flag.
    """
    sent_df = SENT_LISTS.read(spark, data_dir)
    return exclusions.find_uninvited_members(run.campaign(spark, data_dir), sent_df)
