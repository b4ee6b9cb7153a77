"""Run date and extraction window. Jobs never read the system clock, so runs are reproducible."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta


class OutOfOrder(ValueError):
    """Raised when run dates are out of chronological order."""


@dataclass(frozen=True)
class Run:
    """A load on `day`: incremental over changes in [`since`, `day`), or full if `since` is None."""

    day: date
    since: date | None = None
    started: datetime | None = None

    def __post_init__(self) -> None:
        if self.since is not None and self.since >= self.day:
            raise OutOfOrder(
                f"a run on {self.day} cannot extract changes since {self.since}"
            )

    @classmethod
    def daily(
        cls, day: date, since: date | None = None, started: datetime | None = None
    ) -> Run:
        """Create an incremental run starting at `since`, which defaults to the previous day."""
        return cls(day, since or day - timedelta(days=1), started)

    @property
    def is_full(self) -> bool:
        return self.since is None

    @property
    def timestamp(self) -> datetime:
        """The rejection log timestamp: the start time if given, else midnight on the run date."""
        return self.started or datetime.combine(self.day, time.min)

    @property
    def label(self) -> str:
        """A run identifier that is stable across retries, so a rerun replaces its log entries."""
        return f"{self.day} full" if self.is_full else f"{self.day} since {self.since}"
