"""Campaign date boundaries derived from the run date."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta


def add_months(start: date, months: int) -> date:
    """Add months to a date, clamping the day to the end of the resulting month."""
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    return date(year, month + 1, min(start.day, monthrange(year, month + 1)[1]))


def months_between(start: date, end: date) -> int:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return (end.year - start.year) * 12 + end.month - start.month


@dataclass(frozen=True)
class Period:
    """Date boundaries for one run, as plain Python values that allow predicate pushdown.

    Eligibility and file names use the campaign month, which contains the run date. Birthdays and
    unread reminders use the data month, which is the preceding month.
    """

    run_date: date
    lookback_months: int

    @property
    def campaign_month(self) -> date:
        return self.run_date.replace(day=1)

    @property
    def data_month(self) -> int:
        """The birth month (1-12) that is due for an invitation."""
        return self.data_start.month

    @property
    def data_start(self) -> datetime:
        return datetime.combine(add_months(self.campaign_month, -1), time.min)

    @property
    def data_end(self) -> datetime:
        """23:59:59 on the data month's last day. Later fractions of that second are excluded."""
        return datetime.combine(self.campaign_month, time.min) - timedelta(seconds=1)

    @property
    def snapshot_end(self) -> int:
        """The campaign month's last day (yyyyMMdd), through which an affiliation must be active."""
        return int(f"{add_months(self.campaign_month, 1) - timedelta(days=1):%Y%m%d}")

    @property
    def next_start(self) -> int:
        """The next month's first day (yyyyMMdd), the cutoff for a status to take effect."""
        return int(f"{add_months(self.campaign_month, 1):%Y%m%d}")

    @property
    def lookback_start(self) -> date:
        """The earliest read date that qualifies a member as a digital reader."""
        return add_months(self.run_date, -self.lookback_months)

    def shifted(self, months: int) -> Period:
        """Return a copy with the run date shifted by `months`, which may be negative."""
        return replace(self, run_date=add_months(self.run_date, months))

    def series(self, start_offset: int, end_offset: int) -> list[Period]:
        """Return the monthly periods from `start_offset` to `end_offset` months ahead, inclusive."""
        return [self.shifted(offset) for offset in range(start_offset, end_offset + 1)]
