"""Track completed dates per stage so that a workflow can resume."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import SparkSession

from ridecast.sources import folders
from ridecast.sources.stores import DateRanges

_TIME_FORMAT = "%Y%m%dT%H%M%S.%f"


def as_date(ds: date | str) -> date:
    """Convert a date or ISO date string to a date, raising ``ValueError`` for anything else."""
    try:
        return date.fromisoformat(str(ds))
    except ValueError:
        raise ValueError(f"{ds!r} is not an ISO date such as 2020-03-05") from None


def to_date_spans(days: Iterable[date]) -> DateRanges:
    """Merge dates into contiguous, inclusive ranges in ascending order."""
    spans: list[tuple[date, date]] = []
    for day in sorted(set(days)):
        is_consecutive = spans and (day - spans[-1][1]).days == 1
        spans.append((spans.pop()[0] if is_consecutive else day, day))
    return spans


class ProgressTracker:
    """Track each stage with an empty ``FIRST_LAST`` marker file per completed date range."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def unfinished(self, stage: str, days: Iterable[date]) -> list[date]:
        """Return the dates in ``days`` that the stage has not completed, in ascending order."""
        return sorted(set(days) - self.finished(stage))

    def unfinished_spans(self, stage: str, start: date, end: date) -> DateRanges:
        """Return the stage's incomplete date ranges from ``start`` to ``end``, inclusive."""
        completed = [
            day.toordinal() for day in self.finished(stage) if start <= day <= end
        ]
        boundary_pairs = pairwise(
            [start.toordinal() - 1, *sorted(completed), end.toordinal() + 1]
        )
        gaps = (
            (lower + 1, upper - 1)
            for lower, upper in boundary_pairs
            if upper - lower > 1
        )
        return [
            (date.fromordinal(first), date.fromordinal(last)) for first, last in gaps
        ]

    def record(self, stage: str, days: Iterable[date]) -> None:
        """Mark the stage as complete for the given dates."""
        for first, last in to_date_spans(days):
            folders.touch(self._spark, f"{self._folder}/{stage}/{first}_{last}")

    def reached_time(self, stage: str) -> datetime:
        """Return a time-based stage's exclusive high-water mark, or ``datetime.min`` if unset."""
        markers = folders.list_child_names(self._spark, f"{self._folder}/{stage}")
        return max(map(datetime.fromisoformat, markers), default=datetime.min)

    def record_time(self, stage: str, timestamp: datetime) -> None:
        """Record that the stage has processed everything before ``timestamp``."""
        folders.touch(
            self._spark, f"{self._folder}/{stage}/{timestamp.strftime(_TIME_FORMAT)}"
        )

    def finished(self, stage: str) -> set[date]:
        """Return the dates that the stage has completed."""
        completed = set()
        for marker in folders.list_child_names(self._spark, f"{self._folder}/{stage}"):
            first, last = map(as_date, marker.split("_"))
            completed.update(
                first + timedelta(offset) for offset in range((last - first).days + 1)
            )
        return completed
