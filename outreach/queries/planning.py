"""Planning queries: send volumes, reach and upcoming changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outreach.queries.campaign import eligible_members_collapsed
from outreach.queries.run import SAMPLE_RUN, RunConfig
from outreach.reports import planning
from outreach.settings import BRUSSELS
from outreach.sources.tables import COVERAGE, MEMBERS, POPULATION


def campaign_year_plan(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Estimate invitation volumes to budget for the current and next eleven campaigns.

    Returns one row per campaign_month and region, with the number of members due, split into ebox
    and no_ebox by current digital read activity. Follow-ups are not included.
    """
    return planning.build_year_plan(run.campaign(spark, data_dir))


def lookback_sensitivity(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Compute this month's send list sizes for each lookback window from 1 to 36 months.

    Returns one row per region and lookback_months, with ebox_send, no_ebox and paper_send.
    """
    return planning.compute_lookback_sensitivity(run.campaign(spark, data_dir))


def cohort_channel_rollup(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Roll up the cohort's digital reach by location and age.

    Returns one row per region, province and birth_decade, plus subtotals identified by `grain`,
    each with cohort_size, active and active_share.
    """
    return planning.build_digital_reach_rollup(run.campaign(spark, data_dir))


def eligibility_changes(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Find members whose eligibility changes within a year due to a recorded start or end date.

    Returns one row per member_id and campaign_month, with movement set to "enters" or "leaves".
    Applies the Brussels rules to all provinces.
    """
    members_df = MEMBERS.read(spark, data_dir)
    coverage_df = COVERAGE.read(spark, data_dir)
    return planning.find_eligibility_changes(
        members_df, coverage_df, run.settings, BRUSSELS, run.period
    )


def target_coverage_gap(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Count eligible members missing from the suppliers' target lists.

    Returns one row per region, province and birth_year, with the eligible count split into listed,
    listed_elsewhere and unlisted.
    """
    eligible_df = eligible_members_collapsed(spark, data_dir, run)
    return planning.compute_target_coverage_gap(
        eligible_df, POPULATION.read(spark, data_dir), run.settings
    )


def lapsing_readers(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Find members whose last read will be outside the lookback window by their next invitation.

    These are candidates for re-engagement. Returns one row per region and member_id, with
    last_read_at and the date of that invitation (`next_run`).
    """
    return planning.find_lapsing_readers(run.campaign(spark, data_dir))
