"""Forecast send list volumes from a history that may include missing or corrupt lists."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outreach.functions.dates import month_index
from outreach.functions.logic import array_median
from outreach.operators.frames import union_all
from outreach.operators.send_lists import (
    LIST_KEY,
    get_valid_entries,
    get_expected_lists,
    send_lists_to_df,
)
from outreach.periods import add_months
from outreach.settings import Settings

HALF_LIFE_MONTHS = 24

_SEASONAL_NEIGHBOURS = 3
_OUTLIER_TOLERANCE = 0.25
# Makes the slope zero rather than undefined when there is only one month of training data.
_RIDGE_PENALTY = 1e-9


def forecast_volumes(
    sent_lists: DataFrame,
    settings: Settings,
    cutoff_month: date,
    months: int = 3,
    half_life: float = HALF_LIFE_MONTHS,
) -> DataFrame:
    """Return the `forecast` and `actual` size of each list for the months after `cutoff_month`.

    Trains on lists up to and including `cutoff_month`, excluding missing lists and outliers more
    than 25% from the rolling median. Extrapolates a weighted least-squares linear trend whose
    weights decay exponentially with a half-life of `half_life` months.
    """
    start = add_months(cutoff_month.replace(day=1), 1)
    target_lists = get_expected_lists(
        (add_months(start, i) for i in range(months)), settings.region_names
    )
    sizes = (
        union_all(
            [
                get_valid_entries(sent_lists),
                send_lists_to_df(sent_lists.sparkSession, target_lists),
            ]
        )
        .groupBy(*LIST_KEY)
        .agg(
            F.count_distinct("member_id").alias("actual"),
            F.count("file_name").alias("wanted"),
        )
        .withColumn("month", month_index("campaign_month") - month_index(F.lit(start)))
        .filter("month < 0 OR wanted > 0")
    )
    series_window = Window.partitionBy("region", "channel")
    newest_first = series_window.orderBy(F.desc("month"))
    observed = F.when(F.col("month") < 0, F.col("actual"))
    median = array_median(
        F.collect_list(observed).over(
            newest_first.rowsBetween(-_SEASONAL_NEIGHBOURS, _SEASONAL_NEIGHBOURS)
        )
    )
    weight = F.when(
        F.abs(observed - median) <= median * _OUTLIER_TOLERANCE,
        2 ** (F.col("month") / half_life),
    )

    def weighted_mean(value: Column) -> Column:
        total = F.sum(value * F.col("weight")).over(series_window)
        return F.try_divide(total, F.sum("weight").over(series_window))

    elapsed, level = F.col("elapsed"), F.col("level")
    slope = weighted_mean(elapsed * (F.col("actual") - level)) / (
        weighted_mean(elapsed * elapsed) + _RIDGE_PENALTY
    )
    forecast = F.coalesce(level + slope * elapsed, F.max(observed).over(series_window))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("elapsed", F.col("month") - weighted_mean(F.col("month")))
        .withColumn("level", weighted_mean(F.col("actual")))
        .withColumn("forecast", F.greatest(forecast, F.lit(0.0)))
        .filter("wanted > 0")
        .select(*LIST_KEY, "actual", "forecast")
    )
