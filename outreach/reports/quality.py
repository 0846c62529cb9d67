"""Data quality checks for member and target list issues that silently change who is invited."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outreach.functions import identifiers as ids
from outreach.functions.dates import is_valid_ymd
from outreach.functions.logic import any_of, is_true
from outreach.operators.eligibility import is_current
from outreach.operators.frames import union_all
from outreach.operators.regions import is_in_provinces
from outreach.operators.targets import MEMBER_KEY, build_target_population
from outreach.periods import Period
from outreach.session import materialize, run_concurrently
from outreach.settings import PROVINCES, Region, Settings
from outreach.sinks.tables import write_table
from outreach.sources.tables import CampaignInputs

_LISTS_PER_TILE = 128


def build_canonical_id_mapping(inbox: DataFrame, population: DataFrame) -> DataFrame:
    """Map each raw id in the log and target lists to its leniently and strictly cleaned forms."""
    raw_ids = inbox.select(F.col("beneficiary_id").alias("raw_id")).union(
        population.select("raw_id")
    )
    raw_id = F.col("raw_id")
    return (
        raw_ids.filter(raw_id.isNotNull())
        .groupBy(raw_id)
        .agg(
            ids.clean_id(raw_id).alias("clean_id"),
            ids.strict_id(raw_id).alias("strict_id"),
            F.count("*").alias("row_count"),
        )
    )


def profile_id_quality(inputs: CampaignInputs) -> DataFrame:
    """Count "plain", "repaired", "rejected" and "missing" ids per source, plus unknown-id rows."""
    sources = {
        "members": (inputs.members, F.col("member_id")),
        "coverage": (inputs.coverage, F.col("member_id")),
        "signals": (inputs.signals, ids.strip_commas("target_id")),
        "inbox": (inputs.inbox, F.col("beneficiary_id")),
        "population": (inputs.population, F.col("raw_id")),
    }
    raw_ids = union_all(
        df.select(F.lit(name).alias("source"), id_col.alias("text"))
        for name, (df, id_col) in sources.items()
    )
    id_form = (
        F.when(F.isnull("text"), "missing")
        .when(F.isnull("number"), "rejected")
        .when(F.col("number").cast("string") == F.col("text"), "plain")
        .otherwise("repaired")
    )
    # Pre-aggregate to one row per id, source and form to keep the window partitions below small.
    counts_by_id = (
        raw_ids.groupBy("source", "text")
        .count()
        .withColumn("number", ids.id_number(F.col("text")))
        .groupBy("number", "source", id_form.alias("form"))
        .agg(F.sum("count").alias("rows"), F.count("text").alias("texts"))
    )
    is_member = F.bool_or(F.col("source") == "members").over(
        Window.partitionBy("number")
    )
    unknown_rows = F.when(F.isnotnull("number") & ~is_member, F.col("rows")).otherwise(
        0
    )
    return (
        counts_by_id.withColumn("unknown_rows", unknown_rows)
        .groupBy("source", "form")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("texts").alias("text_count"),
            F.sum("unknown_rows").alias("unknown_rows"),
        )
    )


def find_padded_id_misses(
    members: DataFrame, population: DataFrame, settings: Settings, period: Period
) -> DataFrame:
    """Find targeted members dropped because no current record has their id in canonical form."""
    current = members.filter(is_current(settings, period)).withColumnRenamed(
        "member_id", "stored"
    )
    is_canonical = ids.strip_white_space("stored") == F.col("member_id")
    unmatched_members = (
        ids.with_clean_id(current, "stored")
        .groupBy("member_id")
        .agg(
            F.min_by("stored", "row_seq").alias("stored_id"),
            F.count("*").alias("record_count"),
            F.bool_or(is_canonical).alias("found"),
        )
        .filter("NOT found")
    )
    missed_targets = build_target_population(population).join(
        unmatched_members, "member_id"
    )
    return missed_targets.select(*MEMBER_KEY, "stored_id", "record_count")


def validate_member_records(
    members: DataFrame, settings: Settings, output: str
) -> DataFrame:
    """Write records to `sound_records` or `quarantined_records` and return the validation errors."""
    statuses = [*settings.affiliated_statuses, *settings.statuses_never]
    checks: list[tuple[str, str, Column]] = [
        ("bad_id", "member_id", ids.id_number(F.col("member_id")).isNotNull()),
        ("bad_province", "province", F.col("province").isin(*PROVINCES)),
        ("bad_status", "status", F.col("status").isin(statuses)),
        *(
            (f"bad_{name}", name, is_valid_ymd(F.col(name)))
            for name in ("birth_ymd", "end_ymd", "status_ymd")
        ),
    ]
    errors = (
        F.when(
            ~is_true(is_valid),
            F.struct(
                F.lit(error_code).alias("problem"),
                F.col(name).cast("string").alias("found"),
            ),
        )
        for error_code, name, is_valid in checks
    )
    has_errors = any_of(~is_true(is_valid) for _, _, is_valid in checks)
    invalid = members.filter(has_errors).withColumn(
        "problems", F.array_compact(F.array(*errors))
    )
    _, quarantined = run_concurrently(
        members.sparkSession,
        partial(write_table, members.filter(~has_errors), output, "sound_records"),
        partial(write_table, invalid, output, "quarantined_records"),
    )
    return quarantined.select("row_seq", F.inline("problems"))


def find_record_conflicts(
    members: DataFrame, settings: Settings, period: Period
) -> DataFrame:
    """Find members whose current records conflict on province or birth date.

    The campaign's result for these members depends on record order.
    """
    region_count = sum(
        F.arrays_overlap("province_set", F.lit(list(region.provinces))).cast("int")
        for region in settings.regions
    )
    return (
        members.filter(is_current(settings, period) & F.isnotnull("member_id"))
        .groupBy(ids.strip_white_space("member_id").alias("member_id"))
        .agg(
            F.count("*").alias("record_count"),
            F.sort_array(F.collect_set("province")).alias("province_set"),
            F.count_distinct("birth_ymd").alias("birth_dates"),
        )
        .filter("size(province_set) > 1 OR birth_dates > 1")
        .select(
            "member_id",
            "record_count",
            F.array_join(F.col("province_set").cast("array<string>"), ",").alias(
                "provinces"
            ),
            "birth_dates",
            (region_count > 1).alias("both_regions"),
        )
    )


def find_rule_differences(
    eligible: DataFrame, collapsed: Region, ranked: Region
) -> DataFrame:
    """Find members in the provinces of `ranked` whose results differ under the two regions' rules.

    `eligible` contains the eligible members of both regions.
    """
    columns = ("province", "birth_ymd", "opt_out")
    pivot_exprs = (
        F.max(F.when(F.col("region") == region.name, F.col(name))).alias(
            f"{side}_{name}"
        )
        for name in columns
        for side, region in (("collapsed", collapsed), ("ranked", ranked))
    )
    has_diff = any_of(
        ~F.col(f"collapsed_{c}").eqNullSafe(F.col(f"ranked_{c}")) for c in columns
    )
    diff_type = (
        F.when(F.isnull("ranked_opt_out"), "collapsed_only")
        .when(F.isnull("collapsed_opt_out"), "ranked_only")
        .otherwise("values")
    )
    return (
        eligible.filter(is_in_provinces(ranked))
        .groupBy("member_id")
        .agg(*pivot_exprs)
        .filter(has_diff)
        .select(
            "member_id",
            diff_type.alias("difference"),
            "collapsed_province",
            "ranked_province",
            "collapsed_birth_ymd",
            "ranked_birth_ymd",
        )
    )


def compute_list_overlap(population: DataFrame) -> DataFrame:
    """Compute sizes, shared id count and Jaccard index for each pair of overlapping target lists.

    To avoid a self-join on id, ids are counted by the combination of lists they appear on (at most
    fifteen combinations for four lists). Each combination then contributes its count to every list
    pair it contains. Very long combinations are split into tiles and spread across tasks.
    """
    combinations = materialize(
        ids.with_numeric_id(population, "raw_id")
        .groupBy("member_id")
        .agg(F.sort_array(F.collect_set("source_file")).alias("files"))
        .groupBy("files")
        .count()
    )
    sizes = (
        combinations.select(F.explode("files").alias("file"), "count")
        .groupBy("file")
        .agg(F.sum("count"))
    )
    tile_starts = F.explode(
        F.sequence(F.lit(1), F.size("files"), F.lit(_LISTS_PER_TILE))
    )
    left_files = F.posexplode(F.slice("files", F.col("tile"), _LISTS_PER_TILE))
    right_files = F.slice("files", F.col("tile") + F.col("offset") + 1, F.size("files"))
    overlap_counts = (
        combinations.withColumn("tile", tile_starts)
        .repartition("files", "tile")
        .select("*", left_files.alias("offset", "file_a"))
        .select("file_a", F.explode(right_files).alias("file_b"), "count")
        .groupBy("file_a", "file_b")
        .agg(F.sum("count").alias("shared_ids"))
    )
    jaccard = F.expr("shared_ids / (ids_a + ids_b - shared_ids)").alias("jaccard")
    return (
        overlap_counts.join(sizes.toDF("file_a", "ids_a"), "file_a")
        .join(sizes.toDF("file_b", "ids_b"), "file_b")
        .select("file_a", "file_b", "ids_a", "ids_b", "shared_ids", jaccard)
    )
