"""Date range expressions for ownership links and customer contracts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default as-of date for reports. Jobs never read the system clock.
DEFAULT_AS_OF = date(2025, 3, 1)

# Sentinel epoch day for open-ended periods: later than any real date, with headroom against overflow.
OPEN_END_DAY = 2**30


def to_epoch_day(column: str) -> Column:
    """Convert a date or ``timestamp_ntz`` column to days since 1970-01-01."""
    return F.expr(f"unix_date(CAST({column} AS date))")


@dataclass(frozen=True)
class Period:
    """An inclusive date range defined by a start column and an end column.

    A null end means the range is open-ended. The range is empty if the start is null or after the end.
    """

    start: str
    end: str

    @property
    def first_day(self) -> Column:
        """The start date as an epoch day."""
        return to_epoch_day(self.start)

    @property
    def last_day(self) -> Column:
        """The end date as an epoch day, or ``OPEN_END_DAY`` if it is null."""
        return F.coalesce(to_epoch_day(self.end), F.lit(OPEN_END_DAY))

    def has_days(self) -> Column:
        return self.first_day <= self.last_day

    def covers(self, day: date) -> Column:
        return (F.col(self.start) <= day) & self._lasts_until(day)

    def touches_year(self, year: int) -> Column:
        starts_by_year_end = F.col(self.start) <= date(year, 12, 31)
        return (
            self.has_days() & starts_by_year_end & self._lasts_until(date(year, 1, 1))
        )

    def _lasts_until(self, day: date) -> Column:
        return F.col(self.end).isNull() | (F.col(self.end) >= day)


LINK_PERIOD = Period("start_date__c", "end_date__c")
CONTRACT_PERIOD = Period("start_date", "end_date")
