"""Warehouse build options, which also apply to later loads into the same warehouse."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date, timedelta

from starwright.errors import InvalidOptions
from starwright.functions.dates import FIRST_DAY, LAST_DAY

_DATE_OPTIONS = ("calendar_start", "calendar_end")


@dataclass(frozen=True)
class BuildOptions:
    """Configuration for a warehouse build.

    The calendar runs from ``calendar_start`` (inclusive) to ``calendar_end`` (exclusive).
    ``first_sources`` are applied first, in the given order, then the other databases by name.
    ``shipped_dates`` populates new facts with their order's shipped date. ``discounted_totals``
    makes their totals net of the discount, which must then be a fraction.
    """

    calendar_start: date = FIRST_DAY
    calendar_end: date = LAST_DAY + timedelta(days=1)
    first_sources: tuple[str, ...] = ()
    shipped_dates: bool = False
    discounted_totals: bool = False

    def __post_init__(self):
        if self.calendar_start >= self.calendar_end:
            raise InvalidOptions(
                f"the calendar's start, {self.calendar_start}, is not before its end,"
                f" {self.calendar_end}"
            )

    @property
    def calendar_days(self) -> tuple[date, date]:
        """The first and last dates of the calendar, both inclusive."""
        return self.calendar_start, self.calendar_end - timedelta(days=1)

    def to_note(self) -> dict:
        return asdict(self) | {
            name: getattr(self, name).isoformat() for name in _DATE_OPTIONS
        }

    @classmethod
    def from_note(cls, metadata: dict | None) -> BuildOptions:
        if metadata is None:
            return cls()
        dates = {name: date.fromisoformat(metadata[name]) for name in _DATE_OPTIONS}
        return cls(
            **metadata | dates | {"first_sources": tuple(metadata["first_sources"])}
        )


DEFAULT_OPTIONS = BuildOptions()
OPTIONS_METADATA_KEY = "build options"
