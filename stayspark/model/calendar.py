"""Date ranges covered by reports."""

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from ``first_day`` to ``last_day``."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"The calendar ends on {self.last_day}, before {self.first_day}"
            )

    @classmethod
    def of_years(cls, first_year: int, last_year: int) -> "Calendar":
        """Create a calendar covering ``first_year`` through ``last_year`` in full."""
        return cls(date(first_year, 1, 1), date(last_year, 12, 31))

    @property
    def end(self) -> date:
        """The exclusive end date (the day after ``last_day``), analogous to a check-out date."""
        return self.last_day + timedelta(days=1)

    @property
    def days(self) -> int:
        """The number of days covered."""
        return (self.end - self.first_day).days


REPORTING_CALENDAR = Calendar.of_years(2023, 2025)
SALES_CALENDAR = Calendar.of_years(2023, 2026)

# Default as-of date for age calculations; jobs can override it.
SNAPSHOT_DAY = date(2026, 1, 15)
