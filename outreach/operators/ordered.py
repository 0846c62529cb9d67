"""Order-dependent operations on skewed data that avoid sorting a hot key in a single task.

A shared mailbox can account for a third of the delivery log, which rules out a plain window
partitioned by recipient.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from outreach.operators.frames import (
    broadcast_if_small,
    prepare_lookup_table,
    union_all,
)
from outreach.session import materialize

# Keys with more rows than this are too large to process in a single task.
HOT_KEY_ROW_THRESHOLD = 500_000
# Expected number of rows that hot key detection samples for a key at the threshold.
_SAMPLES_PER_HOT_KEY = 200


def cumulative_window(
    partition_cols: Sequence[str], *order_cols: Column | str
) -> WindowSpec:
    """Return a window from the partition's first row through the current row."""
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def detect_hot_keys(df: DataFrame, key: str, heavy_rows: int) -> DataFrame:
    """Return a materialized table of keys that may exceed `heavy_rows`, with their estimated `size`.

    Detection is sample-based, so use it only to distribute work, never to determine results.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / heavy_rows)
    sampled_keys = df.select(key).sample(fraction, seed=1)
    estimated_sizes = sampled_keys.groupBy(key).agg(
        (F.count("*") / fraction).alias("size")
    )
    return materialize(estimated_sizes.filter(F.col("size") > heavy_rows / 2))


def deduplicate_hot_keys(
    df: DataFrame, key: str, heavy_rows: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Keep one row per hot key, assuming that rows with the same `key` are exact duplicates.

    Other rows keep their values and partitioning. The result is safe to shuffle by `key`.
    """
    hot_keys = detect_hot_keys(df, key, heavy_rows)
    if hot_keys.isEmpty():
        return df
    hot_keys = broadcast_if_small(hot_keys)
    deduplicated = df.join(hot_keys, key, "left_semi").distinct()
    return df.join(hot_keys, key, "left_anti").unionByName(deduplicated)


def deduplicate_and_sort(df: DataFrame, *order_cols: str) -> DataFrame:
    """Deduplicate and sort by `order_cols` in a single shuffle.

    Duplicates land in the same task, so apply `deduplicate_hot_keys` first.
    """
    return (
        df.repartitionByRange(*order_cols)
        .dropDuplicates(list(order_cols))
        .sortWithinPartitions(*order_cols)
    )


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Add `value_col` from the key's latest version on or before each event's date, or null.

    `versions` must have one row per key and date. Only distinct event dates are looked up, so a
    key's window is bounded by the number of dates rather than the number of events. `events` is
    scanned twice.
    """
    lookup_dates = events.select(key, date_col, F.lit(True).alias("asked")).distinct()
    latest_value = F.last(value_col, ignorenulls=True).over(
        cumulative_window([key], date_col, F.asc_nulls_first("asked"))
    )
    as_of_values = (
        union_all([versions, lookup_dates])
        .withColumn(value_col, latest_value)
        .filter("asked")
    )
    return events.join(
        as_of_values.select(key, date_col, value_col), [key, date_col], "left"
    )


def exact_median(
    df: DataFrame,
    key: str,
    value_col: str,
    *aggregates: Column,
    heavy_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Compute the exact `median` of non-null values per key, plus `aggregates` of other columns.

    Spark's median holds all of a key's distinct values in one task. For keys with more than
    `heavy_rows` values, a quantile sketch first finds bounds guaranteed to contain the median, and
    values are clamped to those bounds. This preserves the median and leaves on the order of sqrt(n)
    distinct values for a key with n rows. `df` is scanned up to three times.
    """
    values = df.select(key, value_col).dropna(subset=value_col)
    hot_keys = detect_hot_keys(values, key, heavy_rows)
    if max_key_size := hot_keys.agg(F.max("size")).first()[0]:
        accuracy = math.isqrt(int(max_key_size))
        margin = min(0.5, 2 / accuracy + 2 / heavy_rows)
        median_bounds = F.percentile_approx(
            value_col, [0.5 - margin, 0.5 + margin], accuracy
        )
        bounds_by_key = (
            values.join(broadcast_if_small(hot_keys), key, "left_semi")
            .groupBy(key)
            .agg(F.when(F.count("*") > heavy_rows, median_bounds).alias("middle"))
        )
        clamped = F.least(F.greatest(value_col, F.get("middle", 0)), F.get("middle", 1))
        df = df.join(prepare_lookup_table(bounds_by_key), key, "left").withColumn(
            value_col, F.when(F.isnotnull(value_col), clamped)
        )
    return df.groupBy(key).agg(*aggregates, F.median(value_col).alias("median"))


def streaks(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    break_col: str,
    heavy_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Summarize each key's runs of consecutive rows, separated by rows where `break_col` is true.

    Returns the number of `streaks`, the `longest` length, its start time as `longest_start`
    (the earliest on ties), and the length of the streak that is `ongoing` at the key's last row.
    Rows with the same `tiebreak_col` are assumed to be exact duplicates and count once.

    A regular key forms a single slice, so all steps reuse one shuffle by key. Hot keys are
    range-partitioned into slices of equal size. Runs are computed within each slice, leaving
    only a few rows per slice to merge across slice boundaries.
    """
    columns = key, time_col, tiebreak_col, break_col

    def aggregate_regular_keys(regular_df: DataFrame) -> DataFrame:
        return _aggregate_streaks(
            regular_df.repartition(key).distinct().withColumn("slice", F.lit(0)),
            *columns,
        )

    hot_keys = detect_hot_keys(df, key, heavy_rows)
    if hot_keys.isEmpty():
        return aggregate_regular_keys(df)
    hot_keys = broadcast_if_small(hot_keys)
    hot_df = deduplicate_hot_keys(
        df.join(hot_keys, key, "left_semi"), tiebreak_col, heavy_rows
    )
    hot_df = hot_df.repartitionByRange(key, time_col, tiebreak_col).distinct()
    hot_key_streaks = _aggregate_streaks(
        hot_df.withColumn("slice", F.spark_partition_id()), *columns
    )
    return aggregate_regular_keys(df.join(hot_keys, key, "left_anti")).unionByName(
        hot_key_streaks
    )


def _aggregate_streaks(
    sliced_df: DataFrame, key: str, time_col: str, tiebreak_col: str, break_col: str
) -> DataFrame:
    partial_runs = _collapse_interior_runs(
        _runs_within_slices(sliced_df, key, time_col, tiebreak_col, break_col), key
    )
    return (
        _merge_runs_across_slices(partial_runs, key)
        .groupBy(key)
        .agg(
            F.sum("streaks").alias("streaks"),
            F.max("length").alias("longest"),
            _longest_streak_start().alias("longest_start"),
            F.max_by("length", "run").alias("ongoing"),
        )
        .filter("streaks > 0")
    )


def _runs_within_slices(
    sliced_df: DataFrame, key: str, time_col: str, tiebreak_col: str, break_col: str
) -> DataFrame:
    """Compute the `length` (possibly 0) and `start` of each `run` within a slice.

    Runs are numbered by the count of preceding breaks, from 0 to the key's `slice_breaks` total.
    """
    slice_cols = [key, "slice"]
    in_streak = ~F.col(break_col)
    return (
        sliced_df.withColumn(
            "run",
            F.count_if(break_col).over(
                cumulative_window(slice_cols, time_col, tiebreak_col)
            ),
        )
        .groupBy(*slice_cols, "run")
        .agg(
            F.count_if(in_streak).alias("length"),
            F.min(F.when(in_streak, F.col(time_col))).alias("start"),
        )
        .withColumn("slice_breaks", F.max("run").over(Window.partitionBy(*slice_cols)))
        .filter("length > 0 OR run = slice_breaks")
    )


def _collapse_interior_runs(runs: DataFrame, key: str) -> DataFrame:
    """Collapse each slice's interior runs into one row with their `streaks` count and longest run.

    The first and last runs stay separate because they may continue in adjacent slices.
    """
    is_interior = (F.col("run") > 0) & (F.col("run") < F.col("slice_breaks"))
    run_group = F.when(is_interior, 1).otherwise(F.col("run")).alias("run")
    return runs.groupBy(key, "slice", "slice_breaks", run_group).agg(
        F.count_if(F.col("length") > 0).alias("streaks"),
        F.max("length").alias("length"),
        _longest_streak_start().alias("start"),
    )


def _merge_runs_across_slices(partial_runs: DataFrame, key: str) -> DataFrame:
    """Renumber runs across all of a key's slices and merge partial runs with the same number."""
    slice_break_count = F.when(
        F.col("run") == F.col("slice_breaks"), F.col("slice_breaks")
    )
    preceding_slices = (
        Window.partitionBy(key)
        .orderBy("slice")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_runs.withColumn(
            "run",
            F.col("run")
            + F.zeroifnull(F.sum(slice_break_count).over(preceding_slices)),
        )
        .groupBy(key, "run")
        .agg(
            F.max("streaks").alias("streaks"),
            F.sum("length").alias("length"),
            F.min("start").alias("start"),
        )
    )


def _longest_streak_start() -> Column:
    return F.min(F.struct(-F.col("length"), "start"))["start"]
