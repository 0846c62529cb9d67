"""Aggregation of the supplied target lists and matching against eligible members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.functions.dates import ymd_month
from outreach.functions.identifiers import id_number, with_clean_id
from outreach.functions.logic import any_of, is_true
from outreach.operators.eligibility import is_eligible
from outreach.operators.regions import (
    resolve_region_value,
    is_in_provinces,
    explode_regions,
    build_regional_array,
)
from outreach.settings import Region, Settings

MEMBER_KEY = ["region", "member_id"]


def build_target_population(population: DataFrame) -> DataFrame:
    """Return one row per region and clean id, with its number of list rows as `entry_count`."""
    entries = with_clean_id(population, "raw_id")
    return entries.groupBy(*MEMBER_KEY).agg(F.count("*").alias("entry_count"))


def target_rejects(population: DataFrame) -> DataFrame:
    """Count `entries` per region and source file, and those `rejected` for having no valid id."""
    return population.groupBy("region", "source_file").agg(
        F.count("*").alias("entries"),
        F.count_if(id_number(F.col("raw_id")).isNull()).alias("rejected"),
    )


def is_entry_for(region: Region) -> Column:
    """Check whether a target list entry applies to the region."""
    return (
        F.isnotnull("region")
        if region.any_target_list
        else F.col("region") == region.name
    )


def filter_campaign_entries(population: DataFrame, settings: Settings) -> DataFrame:
    """Return the `raw_id` and `region` of list entries that apply to any configured region."""
    return population.filter(any_of(map(is_entry_for, settings.regions))).select(
        "raw_id", "region"
    )


def entry_counts(settings: Settings) -> Column:
    """Build the `entries` aggregate: a regional array of an id's target list row counts."""
    return build_regional_array(
        settings, lambda region: F.count_if(is_entry_for(region))
    ).alias("entries")


def get_targeted_ids(population: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per member_id targeted by the campaign, with its regional `entries` counts."""
    entries = with_clean_id(filter_campaign_entries(population, settings), "raw_id")
    return entries.groupBy("member_id").agg(entry_counts(settings))


def with_cohort_flags(members: DataFrame, settings: Settings) -> DataFrame:
    """Explode members with `entries` and `compute_member_eligibility` columns to a row per region.

    Adds `birth_month` and these flags, which are never null:

        targeted    on the region's target lists
        matched     targeted and eligible
        resident    eligible and in one of the region's provinces
        opted_out   matched, with an active opt-out
        in_cohort   matched, resident and not opted out

    Ids are compared as strings, so a member stored with leading zeros is never matched.
    """
    is_targeted = is_true(F.col("entries") > 0) & F.isnotnull("member_id")
    is_resident = is_true(resolve_region_value(settings, is_in_provinces))
    return explode_regions(members, settings).withColumns(
        {
            "birth_month": ymd_month(F.col("birth_ymd")),
            "targeted": is_targeted,
            "matched": is_targeted & is_eligible(),
            "resident": is_resident,
            "opted_out": is_targeted & F.col("opt_out").eqNullSafe(1),
            "in_cohort": is_targeted & is_resident & F.col("opt_out").eqNullSafe(0),
        }
    )
