"""Date arithmetic and helpers for dates encoded as yyyyMMdd integers.

Timestamps are TIMESTAMP_NTZ, and nothing here depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.periods import Period

UNKNOWN_YEAR = -1
PERIODS_PER_MASK = 63


def timestamp_ntz_literal(value: date) -> Column:
    """Build a TIMESTAMP_NTZ literal. A plain date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value}'")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(date_col), "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def run_date_in_month(date_col: Column | str, run_date: date) -> Column:
    """Return the date in `date_col`'s month with the same day as `run_date`, capped at month end."""
    return F.least(
        F.date_add(month_start(date_col), run_date.day - 1), F.last_day(date_col)
    )


def to_ymd(date_col: Column | str) -> Column:
    """Encode a date as a yyyyMMdd integer."""
    return (
        F.year(date_col).cast("bigint") * 10000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )


def ymd_month(ymd: Column) -> Column:
    """Extract the month (characters 5-6) without validation; null if the value is too short."""
    return F.nullif(F.substring(ymd.cast("string"), 5, 2), F.lit("")).cast("int")


def ymd_year(ymd: Column, step: int = 1) -> Column:
    """Extract the year, floored to a multiple of `step`; UNKNOWN_YEAR unless `ymd` has 8 digits."""
    year = F.floor(ymd / (10000 * step)) * step
    return F.when(_has_eight_digits(ymd), year.cast("int")).otherwise(UNKNOWN_YEAR)


def is_valid_ymd(ymd: Column) -> Column:
    """Check whether the value is a valid eight-digit yyyyMMdd date. Never returns null."""
    month = F.floor(ymd / 100) % 100
    last_day = F.dayofmonth(
        F.last_day(F.make_date(F.floor(ymd / 10000), month, F.lit(1)))
    )
    has_valid_month = _has_eight_digits(ymd) & month.between(1, 12)
    return F.when(has_valid_month, (ymd % 100).between(1, last_day)).otherwise(False)


def with_period_boundaries(run_dates_df: DataFrame, lookback_months: int) -> DataFrame:
    """Add period boundary columns for each `run_date`, matching what `Period` computes."""
    month = month_start("run_date")
    data_month = F.add_months(month, -1)
    return run_dates_df.withColumns(
        {
            "campaign_month": month,
            "data_month": F.month(data_month),
            "data_start": data_month.cast("timestamp_ntz"),
            "data_end": month.cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND"),
            "snapshot_end": to_ymd(F.last_day(month)).try_cast("int"),
            "next_start": to_ymd(F.add_months(month, 1)).try_cast("int"),
            "lookback_start": F.add_months("run_date", -lookback_months),
            "file_suffix": F.format_string("%02d_%04d", F.month(month), F.year(month)),
        }
    )


def campaign_month_for_run(periods: Sequence[Period]) -> Column:
    """Map the `run` column, an index into consecutive `periods`, to its campaign month."""
    return F.add_months(F.lit(periods[0].campaign_month), F.col("run"))


def chunk_periods(
    periods: Sequence[Period], overlap: int = 0
) -> list[Sequence[Period]]:
    """Split periods into chunks that fit one bitmask. Adjacent chunks share `overlap` periods."""
    starts = range(0, len(periods) - overlap, PERIODS_PER_MASK - overlap)
    return [periods[start : start + PERIODS_PER_MASK] for start in starts]


def period_mask(
    periods: Sequence[Period], predicate: Callable[[Period], Column]
) -> Column:
    """Build a bitmask with bit i set when `predicate` is true for `periods[i]`.

    The bitmask covers many months without exploding the row per month, and `bit_or` combines a
    member's masks map-side, before the shuffle.
    """
    _check_mask_size(len(periods))
    bits = (
        F.when(predicate(period), 1 << i).otherwise(0)
        for i, period in enumerate(periods)
    )
    return reduce(Column.bitwiseOR, bits, F.lit(0).cast("bigint"))


def on_or_before_mask(date_col: Column, monthly_dates: Sequence[date]) -> Column:
    """Build a period bitmask of the `monthly_dates` that are on or before `date_col`.

    Expects one date per consecutive month, so only the date in `date_col`'s own month needs to be
    compared, regardless of the number of dates.
    """
    _check_mask_size(len(monthly_dates))
    offset = month_index(date_col) - month_index(F.lit(monthly_dates[0]))
    raw_count = (
        F.when(date_col >= F.get(F.lit(list(monthly_dates)), offset), 1).otherwise(0)
        + offset
    )
    bit_count = F.greatest(F.least(raw_count, F.lit(len(monthly_dates))), F.lit(0))
    return F.bitwise_not(
        F.call_function("shiftleft", F.lit(-1).cast("bigint"), bit_count)
    )


def is_bit_set(mask: Column | str, position: Column | str) -> Column:
    """Check whether the bit at `position` is set in a period bitmask. False for a null mask."""
    return F.bit_get(mask, position).eqNullSafe(1)


def _check_mask_size(num_periods: int) -> None:
    if num_periods > PERIODS_PER_MASK:
        raise ValueError(f"one mask holds at most {PERIODS_PER_MASK} periods")


def _has_eight_digits(ymd: Column) -> Column:
    return ymd.between(10_000_000, 99_999_999)
