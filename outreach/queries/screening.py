"""Queries that measure screening participation, the campaign's target outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outreach.queries.run import SAMPLE_RUN, RunConfig
from outreach.reports import screening
from outreach.sources.tables import SCREENINGS, SENT_LISTS


def screening_uptake(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Compute the share of each campaign's invitations followed by a test within six months.

    Returns one row per campaign_month, channel and letter_followed with invited, screened,
    screened_early and uptake.
    """
    return screening.uptake(*_read_history_tables(spark, data_dir), run.period)


def member_screening_status(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Report each cohort member's screening status and number of unanswered campaigns.

    Returns one row per region and member_id with tests, last_test_date, state and
    unanswered_campaigns.
    """
    return screening.compute_screening_status(
        run.campaign(spark, data_dir), *_read_history_tables(spark, data_dir)
    )


def invitation_lift(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Estimate the campaign's screening lift, using members not yet invited as the control group.

    Returns one row per campaign_month with the sizes of the prompted and waiting groups, the number
    tested in each, expected_tested and lift.
    """
    return screening.compute_invitation_lift(
        run.campaign(spark, data_dir), *_read_history_tables(spark, data_dir)
    )


def _read_history_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return SENT_LISTS.read(spark, data_dir), SCREENINGS.read(spark, data_dir)
