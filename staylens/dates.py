"""Date parameters for a run: the date range to read and the reporting grain."""

from dataclasses import dataclass
from datetime import date, timedelta
from enum import StrEnum
from typing import Self


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after the one containing `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def shard_suffix(day: date) -> str:
    """Format a date as YYYYMMDD, as used in shard names and `event_date`."""
    return day.isoformat().replace("-", "")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of `event_timestamp`."""
    return duration // timedelta(microseconds=1)


class Grain(StrEnum):
    """Reporting period granularity. Labels of the same grain sort chronologically."""

    MONTH = "month"
    QUARTER = "quarter"

    @property
    def months(self) -> int:
        return 1 if self is Grain.MONTH else 3

    def label(self, day: date) -> str:
        """Return the label (YYYY-MM or YYYY-Qn) of the period containing `day`."""
        suffix = (
            f"{day.month:02d}" if self is Grain.MONTH else f"Q{(day.month + 2) // 3}"
        )
        return f"{day.year:04d}-{suffix}"


@dataclass(frozen=True)
class DateRange:
    """A date range, inclusive at both ends."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the range starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def trailing(cls, as_of: date, months: int = 12) -> Self:
        """Return the range ending on `as_of` and starting on the same day of the month `months` months earlier.

        Nonexistent start dates roll over into the next month: a year before 2024-02-29 is 2023-03-01.
        """
        return cls(month_start(as_of, -months) + timedelta(days=as_of.day - 1), as_of)

    @classmethod
    def period(cls, day: date, grain: Grain, offset: int = 0) -> Self:
        """Return the full calendar period containing `day`, shifted forward by `offset` periods."""
        shift = offset * grain.months - (day.month - 1) % grain.months
        return cls(
            month_start(day, shift),
            month_start(day, shift + grain.months) - timedelta(days=1),
        )

    @property
    def suffixes(self) -> tuple[str, str]:
        """Suffixes of the first and last daily shards."""
        return shard_suffix(self.start), shard_suffix(self.end)

    def periods(self, grain: Grain) -> list[str]:
        """Return the labels of all periods that overlap the range, oldest first."""
        months = (
            (self.end.year - self.start.year) * 12 + self.end.month - self.start.month
        )
        return sorted(
            {
                grain.label(month_start(self.start, offset))
                for offset in range(months + 1)
            }
        )
