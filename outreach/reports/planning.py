"""Volume forecasts, reach metrics and what-if analysis for upcoming campaigns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions.dates import (
    is_bit_set,
    chunk_periods,
    campaign_month_for_run,
    ymd_year,
)
from outreach.functions.identifiers import with_clean_id
from outreach.functions.logic import any_of, sum_where
from outreach.operators import routing
from outreach.operators.eligibility import eligible_runs
from outreach.operators.frames import build_dimension_grid, union_all
from outreach.operators.regions import home_region
from outreach.operators.targets import MEMBER_KEY, with_cohort_flags
from outreach.periods import Period
from outreach.plans.backfill import get_targets_by_run
from outreach.plans.campaign import Campaign
from outreach.settings import Region, Settings


def build_year_plan(campaign: Campaign, months: int = 12) -> DataFrame:
    """Forecast invitations for this and upcoming campaigns, assuming digital readers stay active."""
    settings = campaign.settings
    periods = campaign.period.series(0, months - 1)

    def get_due_members(chunk: Sequence[Period]) -> DataFrame:
        month = campaign_month_for_run(chunk).alias("campaign_month")
        targets = get_targets_by_run(campaign.inputs, settings, chunk, only_due=True)
        return (
            with_cohort_flags(
                targets.join(campaign.active, "member_id", "left"), settings
            )
            .filter(F.col("in_cohort") & routing.is_due(month))
            .select(month, "region", F.isnotnull("last_read_at").alias("active"))
        )

    dimensions = [period.campaign_month for period in periods], settings.region_names
    grid = build_dimension_grid(
        campaign.inputs.spark, "campaign_month date, region string", *dimensions
    )
    return (
        union_all([*map(get_due_members, chunk_periods(periods)), grid])
        .groupBy("campaign_month", "region")
        .agg(
            F.count("active").alias("due"),
            F.count_if("active").alias("ebox"),
            F.count_if(~F.col("active")).alias("no_ebox"),
        )
    )


def compute_lookback_sensitivity(campaign: Campaign, max_months: int = 36) -> DataFrame:
    """Compute this month's volumes for every lookback from one month through `max_months`.

    Members are pre-aggregated by last read date, so only those counts are replicated for each
    lookback.
    """
    extended = replace(
        campaign, settings=replace(campaign.settings, lookback_months=max_months)
    )
    counts = (
        extended.decisions.filter("invited OR not_read")
        .groupBy(
            "region", "invited", "not_read", F.to_date("last_read_at").alias("read_day")
        )
        .count()
    )
    regions = build_dimension_grid(
        counts.sparkSession, "region string", campaign.settings.region_names
    )
    scenarios = union_all([counts, regions]).withColumn(
        "lookback_months", F.explode(F.sequence(F.lit(1), F.lit(max_months)))
    )
    lookback_start = F.add_months(F.lit(campaign.run_date), -F.col("lookback_months"))
    routed = routing.with_channel_flags(scenarios, F.col("read_day") >= lookback_start)
    return routed.groupBy("region", "lookback_months").agg(
        *(
            sum_where(F.col(routing.VALIDATION_FLAGS[name]), "count").alias(name)
            for name in ("ebox_send", "no_ebox", "paper_send")
        )
    )


def build_digital_reach_rollup(campaign: Campaign) -> DataFrame:
    """Roll up the cohort's share of digital readers by birth decade, province, region and total."""
    levels = ["region", "province", "birth_decade"]
    sum_exprs = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("cohort_size", "active")
    ]
    base_counts = (
        campaign.cohort.join(campaign.active, "member_id", "left")
        .withColumn("birth_decade", ymd_year(F.col("birth_ymd"), step=10))
        .groupBy(*levels)
        .agg(F.count("*").alias("cohort_size"), F.count("last_read_at").alias("active"))
    )
    grain = (
        F.when(F.grouping("region") == 1, "total")
        .when(F.grouping("province") == 1, "region")
        .when(F.grouping("birth_decade") == 1, "province")
        .otherwise("decade")
    )
    subtotals = base_counts.rollup(*levels).agg(grain.alias("grain"), *sum_exprs)
    return (
        union_all(
            [
                subtotals,
                build_dimension_grid(
                    base_counts.sparkSession, "grain string", ["total"]
                ),
            ]
        )
        .groupBy("grain", *levels)
        .agg(*sum_exprs)
        .withColumn("active_share", F.try_divide("active", "cohort_size"))
    )


def find_eligibility_changes(
    members: DataFrame,
    coverage: DataFrame,
    settings: Settings,
    region: Region,
    period: Period,
    months: int = 12,
) -> DataFrame:
    """Find members who gain or lose eligibility in this and upcoming months, by recorded dates."""
    was_eligible = is_bit_set("eligible_runs", "run")
    is_eligible = is_bit_set("eligible_runs", F.col("run") + 1)
    change_type = F.when(is_eligible, "enters").otherwise("leaves")

    def get_changes(periods: Sequence[Period]) -> DataFrame:
        campaign_months = F.lit([p.campaign_month for p in periods[1:]])
        return (
            eligible_runs(members, coverage, settings, region, periods)
            .select("*", F.posexplode(campaign_months).alias("run", "campaign_month"))
            .filter(was_eligible != is_eligible)
            .select("member_id", "campaign_month", change_type.alias("movement"))
        )

    return union_all(
        map(get_changes, chunk_periods(period.series(-1, months - 1), overlap=1))
    )


def compute_target_coverage_gap(
    eligible: DataFrame, population: DataFrame, settings: Settings
) -> DataFrame:
    """Count contactable members missing from the target lists per province and birth year.

    `eligible` has one row per member across all provinces; the province determines the region.
    """
    regions = list(enumerate(settings.region_names))
    list_membership = (
        with_clean_id(population, "raw_id")
        .groupBy("member_id")
        .agg(
            F.lit(True).alias("on_some_list"),
            *(
                F.bool_or(F.col("region") == name).alias(f"on_list_{i}")
                for i, name in regions
            ),
        )
    )
    on_own_list = any_of(
        (F.col("region") == name) & F.col(f"on_list_{i}") for i, name in regions
    )
    return (
        eligible.withColumn("region", home_region(settings))
        .filter("opt_out = 0 AND region IS NOT NULL")
        .join(list_membership, "member_id", "left")
        .groupBy("region", "province", ymd_year(F.col("birth_ymd")).alias("birth_year"))
        .agg(
            F.count("*").alias("eligible"),
            F.count_if(on_own_list).alias("listed"),
            F.count_if(F.col("on_some_list") & ~on_own_list).alias("listed_elsewhere"),
            F.count_if(F.isnull("on_some_list")).alias("unlisted"),
        )
    )


def find_lapsing_readers(campaign: Campaign) -> DataFrame:
    """Find digital readers whose last read will be outside the lookback at their next invitation."""
    by_birth_month = sorted(
        campaign.period.series(1, 12), key=lambda period: period.data_month
    )
    next_run = F.get(
        F.lit([p.run_date for p in by_birth_month]), F.col("birth_month") - 1
    )
    is_stale = F.col("last_read_at") < F.add_months(
        "next_run", -campaign.settings.lookback_months
    )
    return (
        campaign.cohort.join(campaign.active, "member_id")
        .select(*MEMBER_KEY, "last_read_at", next_run.alias("next_run"))
        .filter(is_stale)
    )
