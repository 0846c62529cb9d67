"""Member eligibility: a current affiliation and an accepted coverage code, one row per member.

Member records are deduplicated in two steps:

1. Records, coverage and opt-outs are joined on the *stored id*, which is the id without trailing
   spaces. Each table is pre-aggregated to one row per stored id before the shuffle. This avoids a
   many-to-many join of records and coverage, so an id with millions of both does not cause skew.
2. Stored ids that differ only in surrounding whitespace are merged into one member.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outreach.functions.dates import is_bit_set, ymd_month, period_mask
from outreach.functions.identifiers import strip_white_space
from outreach.functions.logic import any_of, is_true
from outreach.operators.opt_outs import get_opt_out_ids
from outreach.operators.regions import is_in_provinces, explode_regions
from outreach.periods import Period
from outreach.settings import Region, Settings

_RECORD_VALUE_COLUMNS = ("province", "birth_ymd")
# The "rank" strategy trims only spaces; "collapse" trims all whitespace. Both keep leading zeros.
_STRIP_ID = {"rank": F.trim, "collapse": strip_white_space}


def is_active_through_month_end(period: Period) -> Column:
    return F.col("end_ymd") >= period.snapshot_end


def has_effective_status(settings: Settings, period: Period) -> Column:
    status = F.col("status")
    status_ymd = F.col("status_ymd")
    effective_before = status.isin(*settings.statuses_before) & (
        status_ymd < period.next_start
    )
    effective_on_or_before = status.isin(*settings.statuses_through) & (
        status_ymd <= period.next_start
    )
    return effective_before | effective_on_or_before


def is_invited_class(settings: Settings) -> Column:
    return F.col("member_class") == settings.member_class


def is_current(settings: Settings, period: Period) -> Column:
    """Check whether an affiliation record is current in the campaign month."""
    is_effective = is_active_through_month_end(period) & has_effective_status(
        settings, period
    )
    return is_invited_class(settings) & is_effective


def is_allowed_code(settings: Settings) -> Column:
    """Check whether a coverage code permits an invitation. Null if the code is missing.

    Codes are compared as strings, so '80' is allowed while '7500' falls in the barred range.
    """
    code = F.col("coverage_code")
    return (code >= settings.lowest_code) & ~code.between(*settings.barred_codes)


def stored_id() -> Column:
    """Return the join key for the member tables: member_id without trailing spaces."""
    return F.rtrim("member_id").alias("stored_id")


def summarize_coverage(coverage: DataFrame, settings: Settings) -> DataFrame:
    """Return each stored id's first allowed code, its row_seq, and the first null code's row_seq."""
    allowed_seq = F.when(is_allowed_code(settings), F.col("row_seq"))
    missing_seq = F.when(F.isnull("coverage_code"), F.col("row_seq"))
    return coverage.groupBy(stored_id()).agg(
        F.lit(True).alias("has_coverage"),
        F.min(allowed_seq).alias("allowed_seq"),
        F.min(missing_seq).alias("missing_seq"),
        F.min_by("coverage_code", allowed_seq).alias("allowed_code"),
    )


def is_covered(region: Region) -> Column:
    """Check whether a row left-joined to `summarize_coverage` has a code the region accepts."""
    has_allowed_code = F.isnotnull("allowed_seq")
    if region.keep_missing_code:
        return has_allowed_code | F.isnotnull("missing_seq") | F.isnull("has_coverage")
    return has_allowed_code


def is_eligible() -> Column:
    """Check whether a `compute_member_eligibility` row is eligible, after `explode_regions`."""
    return F.isnotnull("opt_out")


def compute_member_eligibility(
    members: DataFrame,
    coverage: DataFrame,
    signals: DataFrame,
    settings: Settings,
    period: Period,
) -> DataFrame:
    """Return one row per member_id that is eligible in at least one region.

    `province`, `coverage_code`, `birth_ymd` and `opt_out` are regional arrays, with nulls where the
    member is ineligible. A region that filters by province after merging includes all provinces.
    """
    current_records = members.filter(is_current(settings, period))
    return _merge_stored_ids(
        _aggregate_by_stored_id(current_records, coverage, signals, settings), settings
    )


def get_eligible_members(
    members: DataFrame,
    coverage: DataFrame,
    signals: DataFrame,
    settings: Settings,
    period: Period,
) -> DataFrame:
    """Return province, coverage_code, birth_ymd and opt_out per region and eligible member_id."""
    eligibility = compute_member_eligibility(
        members, coverage, signals, settings, period
    )
    return explode_regions(eligibility, settings).filter(is_eligible())


def compute_eligibility_by_run(
    members: DataFrame,
    coverage: DataFrame,
    signals: DataFrame,
    settings: Settings,
    periods: Sequence[Period],
    only_due: bool,
) -> DataFrame:
    """Compute member eligibility for multiple runs at once, with `run` as the index in `periods`.

    As in `compute_member_eligibility`, the first record is selected separately for each run.
    `only_due` limits this to runs in which one of the member's birth dates is due, so a year of runs
    costs about as much as one. `member_runs` is a bitmask of all runs in which the member has a row.
    """
    records = _with_current_run_mask(members, settings, periods)
    stored_ids = _aggregate_by_stored_id(
        records, coverage, signals, settings, "current_runs"
    )
    member_window = Window.partitionBy("member_id")
    run_mask = F.bit_or("current_runs").over(member_window)
    if only_due:
        run_mask = run_mask.bitwiseAND(
            F.bit_or(_due_run_mask(settings, periods)).over(member_window)
        )
    per_run = (
        stored_ids.withColumn("member_runs", run_mask)
        .withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(len(periods) - 1))))
        .filter(is_bit_set("member_runs", "run") & is_bit_set("current_runs", "run"))
    )
    return _merge_stored_ids(per_run, settings, "run", "member_runs")


def eligible_runs(
    members: DataFrame,
    coverage: DataFrame,
    settings: Settings,
    region: Region,
    periods: Sequence[Period],
) -> DataFrame:
    """Return each member_id with an `eligible_runs` bitmask of the periods it is eligible in."""
    per_stored_id = (
        _with_current_run_mask(
            members.filter(_pre_merge_province_filter(region)), settings, periods
        )
        .groupBy(stored_id())
        .agg(F.bit_or("current_runs").alias("current_runs"))
    )
    return (
        per_stored_id.join(summarize_coverage(coverage, settings), "stored_id", "left")
        .filter(is_covered(region))
        .groupBy(_STRIP_ID[region.merge]("stored_id").alias("member_id"))
        .agg(F.bit_or("current_runs").alias("eligible_runs"))
    )


def _with_current_run_mask(
    members: DataFrame, settings: Settings, periods: Sequence[Period]
) -> DataFrame:
    """Filter to potentially current records and add a bitmask of the periods they are current in."""
    earliest = min(periods, key=lambda period: period.run_date)
    is_candidate = (
        F.isnotnull("member_id")
        & is_invited_class(settings)
        & is_active_through_month_end(earliest)
    )
    run_mask = period_mask(
        periods,
        lambda p: is_active_through_month_end(p) & has_effective_status(settings, p),
    )
    return members.filter(is_candidate).withColumn("current_runs", run_mask)


def _due_run_mask(settings: Settings, periods: Sequence[Period]) -> Column:
    """Return a bitmask of the periods in which a stored id's birth date is due in any region."""
    masks_by_birth_month = [0] * 13
    for index, period in enumerate(periods):
        masks_by_birth_month[period.data_month] |= 1 << index
    masks = F.lit(masks_by_birth_month).cast("array<bigint>")
    birth_months = (
        ymd_month(F.col(_region_column_name(region, "birth_ymd")))
        for region in settings.regions
    )
    return reduce(
        Column.bitwiseOR, (F.zeroifnull(F.get(masks, month)) for month in birth_months)
    )


def _aggregate_by_stored_id(
    records: DataFrame,
    coverage: DataFrame,
    signals: DataFrame,
    settings: Settings,
    *group_cols: str,
) -> DataFrame:
    """Aggregate each region's first values by stored id, adding member_id, coverage and opt-out.

    Each region also gets a `qualifies` flag. If regions trim an id differently, there is one row
    per trimmed id, and a region's flag can be true only on the row that matches its own trimming.
    """
    regions = settings.regions
    first_values = (
        records.filter(
            F.isnotnull("member_id") & any_of(map(_pre_merge_province_filter, regions))
        )
        .groupBy(stored_id(), *group_cols)
        .agg(*(agg for region in regions for agg in _first_value_aggs(region)))
    )
    opt_outs = (
        get_opt_out_ids(signals, settings)
        .toDF("stored_id")
        .withColumn("opt_out", F.lit(1))
    )
    member_ids = F.array("rank_id", F.nullif("collapse_id", "rank_id"))
    qualification_flags = {
        _region_column_name(region, "qualifies"): (
            F.col("member_id") == F.col(f"{region.merge}_id")
        )
        & F.isnotnull(_region_column_name(region, "record_seq"))
        & is_covered(region)
        for region in regions
    }
    return (
        first_values.join(summarize_coverage(coverage, settings), "stored_id", "left")
        .join(opt_outs, "stored_id", "left")
        .withColumns(
            {
                f"{strategy}_id": strip("stored_id")
                for strategy, strip in _STRIP_ID.items()
            }
        )
        .withColumn("member_id", F.explode(member_ids))
        .withColumns(qualification_flags)
        .filter(any_of(map(F.col, qualification_flags)))
    )


def _first_value_aggs(region: Region) -> list[Column]:
    """Build aggregates for a stored id's first record, or its first non-null value per column.

    Each value is paired with its record's `row_seq`, which determines precedence when the member's
    stored ids are merged.
    """
    record_seq = F.when(_pre_merge_province_filter(region), F.col("row_seq"))
    aggs = {"record_seq": F.min(record_seq)}
    for name in _RECORD_VALUE_COLUMNS:
        seq = (
            record_seq
            if region.merge == "rank"
            else F.when(F.isnotnull(name), record_seq)
        )
        aggs |= {name: F.min_by(name, seq), f"{name}_seq": F.min(seq)}
    return [agg.alias(_region_column_name(region, name)) for name, agg in aggs.items()]


def _merge_stored_ids(
    stored_ids: DataFrame, settings: Settings, *group_cols: str
) -> DataFrame:
    region_aggs = [_merged_value_aggs(region) for region in settings.regions]
    return stored_ids.groupBy("member_id", *group_cols).agg(
        *(
            F.array(*(aggs[name] for aggs in region_aggs)).alias(name)
            for name in region_aggs[0]
        )
    )


def _merged_value_aggs(region: Region) -> dict[str, Column]:
    """Build aggregates that merge a member's qualifying stored ids into the region's values."""
    qualifies = F.col(_region_column_name(region, "qualifies"))
    record_seq = F.col(_region_column_name(region, "record_seq"))

    def first_qualifying(value: Column | str, seq: Column) -> Column:
        return F.min_by(value, F.when(qualifies, seq))

    province, birth_ymd = (
        first_qualifying(
            _region_column_name(region, name),
            F.col(_region_column_name(region, f"{name}_seq")),
        )
        for name in _RECORD_VALUE_COLUMNS
    )
    code = F.col("allowed_code")
    opt_out = F.zeroifnull("opt_out")
    if region.merge == "rank":
        if region.keep_missing_code:
            code = F.when(~is_true(F.col("missing_seq") < F.col("allowed_seq")), code)
        code = first_qualifying(code, record_seq)
        opt_out = first_qualifying(opt_out, record_seq)
    else:
        code = first_qualifying(code, F.when(code.isNotNull(), record_seq))
        opt_out = F.max(F.when(qualifies, opt_out))
    return {
        "province": province,
        "coverage_code": code,
        "birth_ymd": birth_ymd,
        "opt_out": opt_out,
    }


def _region_column_name(region: Region, name: str) -> str:
    """Return the name of a region-specific intermediate column."""
    return f"{name}_in_{region.name}"


def _pre_merge_province_filter(region: Region) -> Column:
    return is_in_provinces(region) if region.province_before_merge else F.lit(True)
