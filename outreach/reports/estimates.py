"""Fast delivery log statistics, mostly estimated from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outreach.functions import documents as doc
from outreach.functions.dates import month_start
from outreach.functions.identifiers import with_numeric_id, with_id_text
from outreach.operators.engagement import deduplicate_documents
from outreach.operators.frames import (
    broadcast_if_small,
    prepare_lookup_table,
    with_membership_flag,
)
from outreach.periods import Period
from outreach.session import materialize
from outreach.settings import Settings

# 2^14 registers or ids per sketch give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def build_monthly_reader_sketches(inbox: DataFrame, settings: Settings) -> DataFrame:
    """Build a HyperLogLog `sketch` (about 16 KB) of digital readers per org and `read_month`."""
    reads = inbox.filter(
        F.isnotnull("org")
        & (F.col("channel") == settings.digital_channel)
        & doc.is_read_before(doc.FAR_FUTURE_DATE)
    )
    return (
        with_numeric_id(reads, "beneficiary_id")
        .groupBy("org", month_start("read_at").alias("read_month"))
        .agg(F.hll_sketch_agg("member_id", _HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_rolling_readership(
    sketches: DataFrame, period: Period, months: int = 36
) -> DataFrame:
    """Estimate distinct readers per org over the full lookback months before each `window_end`."""
    month_offset = F.explode(F.sequence(F.lit(1), F.lit(period.lookback_months)))
    first_window_end = period.shifted(1 - months).campaign_month
    return (
        sketches.withColumn("later", month_offset)
        .withColumn("window_end", F.add_months("read_month", F.col("later")))
        .filter(F.col("window_end").between(first_window_end, period.campaign_month))
        .groupBy("org", "window_end")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("readers"))
    )


def estimate_read_delay_quantiles(inbox: DataFrame, settings: Settings) -> DataFrame:
    """Estimate the p50, p90 and p99 read delay in seconds for each kind of digital document."""
    percentiles = (50, 90, 99)
    delays = deduplicate_documents(
        inbox.filter(doc.is_digital(settings) & doc.has_valid_read_time()),
        doc.document_kind().alias("kind"),
        doc.read_delay_seconds().cast("bigint").alias("seconds"),
    )
    quantiles = F.percentile_approx(
        "seconds", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return delays.groupBy("kind").agg(
        F.count("*").alias("documents"),
        *(
            quantiles[i].alias(f"p{percentile}_seconds")
            for i, percentile in enumerate(percentiles)
        ),
    )


def find_heavy_hitters(inbox: DataFrame, k: int = 1000) -> DataFrame:
    """Find ids that account for at least 1/`k` of the log rows with a clean id.

    A single rollup computes the per-id counts and the grand total, which has a null id. At most
    `k` ids can qualify, so only the top counts are moved to a single partition.
    """
    ids = with_numeric_id(inbox, "beneficiary_id")
    return (
        ids.rollup("member_id")
        .agg(F.count("*").alias("estimated_rows"))
        .orderBy(F.desc("estimated_rows"), F.asc_nulls_first("member_id"))
        .limit(k + 1)
        .withColumn("total_rows", F.max("estimated_rows").over(Window.partitionBy()))
        .filter(F.col("estimated_rows") * k >= F.col("total_rows"))
        .dropna(subset="member_id")
        .transform(with_id_text)
    )


def estimate_list_digital_reach(
    population: DataFrame,
    inbox: DataFrame,
    settings: Settings,
    period: Period,
    sketch_size: int = 2**_HLL_LG_CONFIG_K,
) -> DataFrame:
    """Estimate the number of `listed` and digitally `reachable` ids per target list.

    Each list is summarised by a theta sketch stored as rows: roughly `sketch_size` ids whose hash
    falls below the list's threshold. The full log is then semi-joined to those ids. Intersecting
    with a sketch of the log instead would be too imprecise for a list much smaller than the
    readership. A list that fits in its sketch is counted exactly.
    """
    list_key = ["region", "source_file"]
    entries = with_numeric_id(population, "raw_id").select(*list_key, "member_id")
    theta = F.least(F.lit(1.0), sketch_size / F.approx_count_distinct("member_id"))
    thresholds = prepare_lookup_table(
        entries.groupBy(*list_key).agg(theta.alias("theta"))
    )
    normalized_hash = F.xxhash64("member_id") / 2.0**64 + 0.5
    sketches = materialize(
        entries.join(thresholds, list_key)
        .filter(normalized_hash <= F.col("theta"))
        .distinct()
    )
    reads = with_numeric_id(
        inbox.filter(doc.is_recent_read(settings, period)), "beneficiary_id"
    )
    sampled_ids = broadcast_if_small(sketches.select("member_id"))
    readers = (
        reads.join(sampled_ids, "member_id", "left_semi").select("member_id").distinct()
    )
    counts = {"listed": F.count("*"), "reachable": F.count_if("active")}
    return (
        with_membership_flag(sketches, readers, "active")
        .groupBy(*list_key)
        .agg(
            *(
                F.round(n / F.max("theta")).cast("bigint").alias(c)
                for c, n in counts.items()
            )
        )
    )
