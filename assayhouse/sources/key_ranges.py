"""Min/max key statistics for a table's past day partitions, used for partition pruning.

Rows land in the partition of the day they are appended, so statistics are only computed for days
before yesterday. Any other write to a partition invalidates its statistics. Partitions without
statistics are never pruned.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.sources.files import StateFile

Key = int | str


@dataclass(frozen=True)
class KeyRanges:
    """Cached key ranges per day. ``scan`` reads the given days, including ``day_column``."""

    note: StateFile
    scan: Callable[[Collection[str]], DataFrame]
    day_column: str | None

    def overlapping(
        self, days: set[str], key: str, min_key: Key, max_key: Key
    ) -> set[str]:
        """Return the ``days`` that may contain a ``key`` in ``[min_key, max_key]``."""
        return days - {
            day
            for day, (day_min, day_max) in self._measured(days, key).items()
            if day_min is None or day_max < min_key or max_key < day_min
        }

    def forget(self, days: Collection[str] | None = None) -> None:
        """Invalidate the statistics for ``days``, or for all days by default."""
        if days is None:
            self.note.clear()
        elif stats := self.note.read():
            for ranges in stats.values():
                for day in days:
                    ranges.pop(day, None)
            self.note.write(stats)

    def _measured(self, days: set[str], key: str) -> dict[str, list[Key | None]]:
        stats = self.note.read() or {}
        ranges = stats.setdefault(key, {})
        yesterday = (datetime.now(timezone.utc).date() - timedelta(days=1)).isoformat()
        if missing_days := {day for day in days if day < yesterday} - set(ranges):
            by_day = self.scan(missing_days).groupBy(
                F.col(self.day_column).cast("string")
            )
            for day, *bounds in by_day.agg(F.min(key), F.max(key)).collect():
                ranges[day] = bounds
            self.note.write(stats)
        return ranges
