from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from outreach.functions import dates
from outreach.operators.frames import build_dimension_grid
from outreach.periods import Period

BOUND_FIELDS = (
    "campaign_month",
    "data_month",
    "data_start",
    "data_end",
    "snapshot_end",
    "next_start",
    "lookback_start",
)
FOUR_YEAR_DATES = [date(2023, 1, 1) + timedelta(days=n) for n in range(1461)]


def get_bounds(period):
    return tuple(getattr(period, name) for name in BOUND_FIELDS)


def test_january_period_uses_december_of_previous_year():
    assert get_bounds(Period(date(2026, 1, 31), 23)) == (
        date(2026, 1, 1),
        12,
        datetime(2025, 12, 1),
        datetime(2025, 12, 31, 23, 59, 59),
        20260131,
        20260201,
        date(2024, 2, 29),
    )


def test_series_restores_day_of_month_after_short_month():
    series = Period(date(2026, 1, 31), 18).series(0, 2)
    assert [period.run_date.day for period in series] == [31, 28, 31]


def test_period_boundary_columns_match_period_objects(spark):
    for row in dates.with_period_boundaries(
        build_dimension_grid(spark, "run_date date", FOUR_YEAR_DATES), 18
    ).collect():
        assert get_bounds(row) == get_bounds(Period(row.run_date, 18))


def test_parses_and_validates_yyyymmdd_integers(spark):
    expected = {
        19670412: (4, 1967, 1960, True),
        20240229: (2, 2024, 2020, True),
        99991231: (12, 9999, 9990, True),
        19000229: (2, 1900, 1900, False),
        19610431: (4, 1961, 1960, False),
        19612504: (25, 1961, 1960, False),
        19610000: (0, 1961, 1960, False),
        196104: (4, -1, -1, False),
        19614: (4, -1, -1, False),
        1961: (None, -1, -1, False),
        -(2**31): (74, -1, -1, False),
        None: (None, -1, -1, False),
    }
    ymd = F.col("ymd")
    result = build_dimension_grid(spark, "ymd int", expected).select(
        ymd,
        dates.ymd_month(ymd),
        dates.ymd_year(ymd),
        dates.ymd_year(ymd, step=10),
        dates.is_valid_ymd(ymd),
    )
    assert {row[0]: row[1:] for row in result.collect()} == expected


@pytest.mark.parametrize("months", [1, 14, dates.PERIODS_PER_MASK])
def test_on_or_before_mask_matches_per_date_comparison(spark, months):
    month_ends = [
        p.run_date for p in Period(date(2026, 3, 31), 18).series(1 - months, 0)
    ]
    days = build_dimension_grid(spark, "day date", FOUR_YEAR_DATES)
    for day, mask in days.withColumn(
        "m", dates.on_or_before_mask(F.col("day"), month_ends)
    ).collect():
        assert mask == sum(1 << i for i, end in enumerate(month_ends) if end <= day)


def test_period_mask_rejects_more_periods_than_bits(spark):
    with pytest.raises(ValueError, match="at most"):
        dates.period_mask(
            Period(date(2026, 1, 1), 18).series(0, 63), lambda _: F.lit(True)
        )
