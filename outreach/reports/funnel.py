"""Funnel counts showing where member rows are dropped or duplicated in the monthly job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.functions.logic import sum_where
from outreach.operators.eligibility import is_current, is_eligible, stored_id
from outreach.operators.frames import build_dimension_grid, union_all
from outreach.operators.regions import explode_regions
from outreach.plans.campaign import Campaign

STAGE_SCHEMA = "stage string, row_count bigint, id_count bigint, bad_rows bigint"
# Decision columns that `stage_counts` requires in addition to the release columns.
COUNTED_COLUMNS = (
    "opt_out",
    "matched",
    "birth_month",
    "recent_reads",
    "unread_reminders",
)


def build_stage_funnel(campaign: Campaign) -> DataFrame:
    """Count rows, distinct ids and unusable rows per region and stage.

    A row is unusable if it has no id or, in the cohort stage, no birth month.
    """
    regions = build_dimension_grid(
        campaign.inputs.spark, "region string", campaign.settings.region_names
    )
    counts = (
        union_all([campaign.all_decisions, regions])
        .groupBy("region")
        .agg(stage_counts())
    )
    extract_counts = explode_regions(
        compute_extract_counts(campaign), campaign.settings
    )
    return counts.select("region", F.inline("stages")).unionByName(extract_counts)


def stage_counts() -> Column:
    """Build the `stages` aggregate over a region's `all_decisions`, excluding the extract stage."""
    return F.array(
        _member_stage_counts("eligible", is_eligible()),
        _input_stage_counts("targets", "entries"),
        _member_stage_counts("matched", F.col("matched")),
        _member_stage_counts(
            "cohort", F.col("in_cohort"), unusable=F.isnull("birth_month")
        ),
        _input_stage_counts("active", "recent_reads"),
        _input_stage_counts("unread", "unread_reminders"),
        *(
            _member_stage_counts(flag, F.col(flag))
            for flag in ("ebox", "no_ebox", "paper")
        ),
    ).alias("stages")


def compute_extract_counts(campaign: Campaign) -> DataFrame:
    """Return a single row of counts for the "extract" stage, shared by all regions."""
    counts = _count_extract_rows_per_id(campaign).agg(
        _input_stage_counts("extract", "rows").alias("counts")
    )
    return counts.select("counts.*")


def _count_extract_rows_per_id(campaign: Campaign) -> DataFrame:
    """Count the member extract's `rows` per stored id without building the extract."""
    current = campaign.inputs.members.filter(
        is_current(campaign.settings, campaign.period)
    )
    record_counts = current.groupBy("member_id").agg(F.count("*").alias("records"))
    code_counts = campaign.inputs.coverage.groupBy(stored_id()).agg(
        F.count("*").alias("codes")
    )
    joined_row_count = F.col("records") * F.coalesce("codes", F.lit(1))
    return (
        record_counts.select("*", stored_id())
        .join(code_counts.filter("codes > 1"), "stored_id", "left")
        .select("member_id", joined_row_count.alias("rows"))
    )


def _input_stage_counts(stage: str, count_col: str) -> Column:
    """Aggregate a stage whose row count per id, including the null id, is in `count_col`."""
    id_count = F.count_if(F.isnotnull("member_id") & (F.col(count_col) > 0))
    return _build_stage_struct(
        stage,
        F.zeroifnull(F.sum(count_col)),
        id_count,
        sum_where(F.isnull("member_id"), count_col),
    )


def _member_stage_counts(
    stage: str, in_stage: Column, unusable: Column | bool = False
) -> Column:
    """Aggregate a stage that has one row per member matching `in_stage`."""
    member_count = F.count_if(in_stage)
    return _build_stage_struct(
        stage, member_count, member_count, F.count_if(in_stage & unusable)
    )


def _build_stage_struct(
    stage: str, row_count: Column, id_count: Column, unusable: Column
) -> Column:
    return F.struct(
        F.lit(stage).alias("stage"),
        row_count.alias("row_count"),
        id_count.alias("id_count"),
        unusable.alias("bad_rows"),
    )
