"""Reporting calendar and cost attribution rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date


def _month_index(day: date) -> int:
    return day.year * 12 + day.month - 1


def _month_start_from_index(index: int) -> date:
    return date(index // 12, index % 12 + 1, 1)


@dataclass(frozen=True)
class Calendar:
    """The reporting months that begin on or after `start` and are complete by `as_of`.

    A month is identified by its first day. Its *end* is exclusive: midnight at the start of the
    next month.
    """

    start: date
    as_of: date

    @property
    def first_index(self) -> int:
        return _month_index(self.start) + (self.start.day > 1)

    @property
    def last_index(self) -> int:
        return _month_index(self.as_of) - 1

    @property
    def first(self) -> date:
        return _month_start_from_index(self.first_index)

    @property
    def last(self) -> date:
        """The last completed month; earlier than `first` if no month is complete yet."""
        return _month_start_from_index(self.last_index)

    @property
    def end(self) -> date:
        """The exclusive end date of the last completed month."""
        return _month_start_from_index(self.last_index + 1)

    @property
    def months(self) -> list[date]:
        return [
            _month_start_from_index(i)
            for i in range(self.first_index, self.last_index + 1)
        ]

    @classmethod
    def spanning(cls, months: Sequence[date]) -> Calendar:
        """Return the shortest calendar that covers all of `months`."""
        return cls(min(months), _month_start_from_index(_month_index(max(months)) + 1))


@dataclass(frozen=True)
class Rules:
    """Attribution rules. The defaults reproduce the existing finance reports.

    Attributes:
        excluded_owners: Umbrella owners whose links are ignored.
        low_priority_owners: Owners demoted when a device has multiple owners, lowest priority first.
        keep_last_resort: Fall back to a low-priority owner if the device would otherwise be dropped.
        clean_first: Unwrap Aeris plan names before filtering, so wrapped trial plans are dropped too.
        keep_null_keys: Include charges with a null tariff in summaries instead of dropping them.
    """

    excluded_owners: tuple[str, ...] = ("Consortium",)
    low_priority_owners: tuple[str, ...] = (
        "Unknown Entity",
        "Recycler",
        "Engineering",
        "Factory",
    )
    keep_last_resort: bool = False
    clean_first: bool = False
    keep_null_keys: bool = False


# Default reporting period for the built-in queries.
DEFAULT_CALENDAR = Calendar(start=date(2014, 1, 1), as_of=date(2016, 1, 15))
# Default period for the month-end close queries, as of a few days after January 2016 ended.
CLOSING_CALENDAR = Calendar(start=date(2014, 1, 1), as_of=date(2016, 2, 5))
DEFAULT_RULES = Rules()
