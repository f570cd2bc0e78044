"""Crash-safe rewrites of day partitions with rows computed from those same partitions.

An overwrite deletes a partition's files before moving the new ones in. If the job failed in
between, a rerun would have no source data. New rows are therefore staged next to the table first,
and a commit intent records their location until the table and all derived data are up to date.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from itertools import count

from pyspark.sql import DataFrame

from assayhouse.sources.files import ManagedFolder
from assayhouse.sources.scratch import materialize
from assayhouse.sources.warehouse import Days, Partitions, Table, get_partition_days

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Changes:
    """A table's changed days and, if known, the changed hour numbers."""

    days: Days = ()
    hours: Collection[int] | None = None


# Updates derived tables after a change. On recovery it is called again, for whole days.
PostCommitHook = Callable[[Changes], None]


@dataclass(frozen=True)
class _CommitIntent:
    """Write-ahead record of a pending commit. ``folder`` is None for an unstaged initial load."""

    folder: str | None
    replace: list[str]
    extend: list[str]
    has_follow_up: bool


class DayRewrite:
    """Context manager for rewriting day partitions. Recovers any interrupted rewrite on entry."""

    def __init__(
        self, table: Table, post_commit_hook: PostCommitHook | None = None
    ) -> None:
        self._table = table
        self._follow_up = post_commit_hook
        self._parts = count()
        self._needed_by_next_run = False

    def __enter__(self) -> DayRewrite:
        self._table.refresh()
        if pending_intent := self._table.unfinished_rewrite.read():
            self._resume(_CommitIntent(**pending_intent))
        self._folder = ManagedFolder(
            self._table.spark, self._table.staging_path, "rewrite-"
        )
        return self

    def __exit__(self, *exc_info: object) -> None:
        if not self._needed_by_next_run:
            self._folder.remove()

    def fill(self, df: DataFrame) -> None:
        """Run the initial load of an empty table. There is no data to lose, so skip staging."""
        intent = self._announce(None, (), ())
        self._table.replace_days(df, ())
        self._finish(intent)

    def stage(self, df: DataFrame) -> DataFrame:
        """Stage ``df`` for publishing and return the staged copy."""
        return materialize(df, f"{self._folder.path}/part-{next(self._parts)}")

    def publish(
        self,
        replace: Partitions,
        extend: Partitions = (),
        arranged: DataFrame | None = None,
        hours: Collection[int] | None = None,
    ) -> None:
        """Commit the staged rows: overwrite the ``replace`` partitions and append to ``extend``.

        ``arranged`` optionally supplies the replacement rows, already partitioned by output file.
        ``hours`` optionally tells the post-commit hook that only those hours changed.
        """
        self._needed_by_next_run = True
        intent = self._announce(self._folder.path, replace, extend)
        if arranged is not None:
            self._table.replace_days(arranged, replace, arrange=False)
        elif replace:
            self._table.replace_days(self._staged(intent, replace), replace)
        if extend:
            self._table.append(self._staged(intent, extend))
        self._finish(intent, hours)
        self._needed_by_next_run = False

    def _resume(self, intent: _CommitIntent) -> None:
        table = self._table
        if intent.has_follow_up and not self._follow_up:
            raise RuntimeError(
                f"a merge into {table.name} was stopped; run that job again first"
            )
        if intent.replace:
            table.replace_days(self._staged(intent, intent.replace), intent.replace)
        if intent.extend:
            table.append(
                self._staged(intent, intent.extend).exceptAll(table.read(intent.extend))
            )
        self._finish(intent)
        if intent.folder:
            log.warning(
                "finished a stopped rewrite; %s is no longer needed", intent.folder
            )

    def _announce(
        self, folder: str | None, replace: Partitions, extend: Partitions
    ) -> _CommitIntent:
        intent = _CommitIntent(
            folder, sorted(replace), sorted(extend), self._follow_up is not None
        )
        self._table.unfinished_rewrite.write(asdict(intent))
        return intent

    def _staged(self, intent: _CommitIntent, partitions: Partitions) -> DataFrame:
        table = self._table
        reader = table.spark.read.schema(table.spec.schema)
        staged_df = reader.parquet(intent.folder, recursiveFileLookup=True)
        return staged_df.filter(table.row_is_in(partitions))

    def _finish(
        self, intent: _CommitIntent, hours: Collection[int] | None = None
    ) -> None:
        days = (
            get_partition_days(intent.replace + intent.extend)
            if intent.folder
            else self._table.days()
        )
        if self._follow_up and days:
            self._follow_up(Changes(days, hours))
        self._table.unfinished_rewrite.clear()
