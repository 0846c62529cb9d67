"""Data quality queries for ids, member records and target lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outreach.operators.changes import flatten_recipient_ids
from outreach.operators.targets import target_rejects
from outreach.queries.campaign import eligible_members
from outreach.queries.run import SAMPLE_RUN, RunConfig
from outreach.reports import quality
from outreach.settings import BRUSSELS, WALLONIE
from outreach.sources.tables import (
    INBOX,
    INBOX_CHANGES,
    MEMBERS,
    POPULATION,
    CampaignInputs,
)


def id_canonicalize(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Map the raw ids in the log and target lists to their canonical forms.

    Returns one row per raw_id, with clean_id, strict_id (which accepts whole numbers only) and
    row_count.
    """
    return quality.build_canonical_id_mapping(
        INBOX.read(spark, data_dir), POPULATION.read(spark, data_dir)
    )


def id_flatten(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Flatten the multi-part recipient ids in the change feed.

    Returns one row per change_seq, with the concatenated flat_id and the normalized member_id.
    """
    return flatten_recipient_ids(INBOX_CHANGES.read(spark, data_dir))


def id_quality_report(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Profile id quality by source and type of issue.

    Returns one row per source and form (plain, repaired, rejected or missing), with row_count,
    text_count and unknown_rows (rows that match no member).
    """
    return quality.profile_id_quality(CampaignInputs.read(spark, data_dir))


def padded_id_misses(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Find targeted members who are never invited because of the id format in their member record.

    Returns one row per region and member_id, with the stored_id to correct and its record_count.
    """
    members_df = MEMBERS.read(spark, data_dir)
    population_df = POPULATION.read(spark, data_dir)
    return quality.find_padded_id_misses(
        members_df, population_df, run.settings, run.period
    )


def member_record_validation(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Validate affiliation records and quarantine those with invalid values.

    Writes `sound_records` and `quarantined_records`. Returns one row per row_seq and problem, with
    the invalid value.
    """
    members_df = MEMBERS.read(spark, data_dir)
    return quality.validate_member_records(
        members_df, run.settings, run.folder(spark, "members")
    )


def member_record_conflicts(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Find members whose region or invitation month depends on the order of conflicting records.

    Returns one row per member_id, with record_count, provinces, the birth_dates count and a
    both_regions flag for members who match both regions.
    """
    return quality.find_record_conflicts(
        MEMBERS.read(spark, data_dir), run.settings, run.period
    )


def regional_rule_differences(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Compare Wallonie's eligible members under its own rules and under the Brussels rules.

    Returns one row per affected member_id, with the difference type and the province and birth date
    under each rule set.
    """
    eligible_df = eligible_members(
        spark, data_dir, run.with_regions(BRUSSELS, WALLONIE)
    )
    return quality.find_rule_differences(
        eligible_df, collapsed=BRUSSELS, ranked=WALLONIE
    )


def target_list_rejects(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Count entries without a valid id in each target list, for reporting to its supplier.

    Returns one row per region and source_file, with entries and rejected.
    """
    return target_rejects(POPULATION.read(spark, data_dir))


def target_list_overlap(
    spark: SparkSession, data_dir: str, run: RunConfig = SAMPLE_RUN
) -> DataFrame:
    """Measure id overlap between target lists to detect duplicate or misfiled deliveries.

    Returns one row per (file_a, file_b) pair sharing an id, with both sizes, shared_ids and jaccard.
    """
    return quality.compute_list_overlap(POPULATION.read(spark, data_dir))
