"""Idempotent micro-batch processing with ``foreachBatch``.

After a restart, Spark replays the interrupted batch with the same ID and rows. ``MicroBatch``
makes this safe: appends skip rows written by an earlier attempt, and state is read from the
previous batch rather than from the failed attempt.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from assayhouse.sources.files import StateFile
from assayhouse.sources.scratch import cached
from assayhouse.sources.warehouse import Table, Warehouse

# Initial stream time before any timestamp has been seen, in microseconds since the epoch.
MIN_TIMESTAMP_SENTINEL = -(2**62)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent appends and retry-safe state.

    ``first_tried`` is the UTC date of the first attempt if this is a retry, otherwise ``None``.
    """

    rows: DataFrame
    stream: str
    number: int
    first_tried: str | None
    folder: str

    @classmethod
    def start(
        cls, warehouse: Warehouse, stream: str, batch_id: int, df: DataFrame
    ) -> MicroBatch:
        stream_dir = stream_folder(warehouse, stream)
        state_file = StateFile(warehouse.spark, f"{stream_dir}/last_started.json")
        last_batch_id, first_attempt_date = state_file.read() or (None, None)
        if last_batch_id == batch_id:
            return cls(df, stream, batch_id, first_attempt_date, stream_dir)
        state_file.write([batch_id, datetime.now(timezone.utc).date().isoformat()])
        return cls(df, stream, batch_id, None, stream_dir)

    def append_once(
        self, table: Table, df: DataFrame, key: Sequence[str] | None = None
    ) -> int:
        """Idempotently append ``df`` to a landing table and return the number of rows added.

        A retry adds only missing rows, even after a partial commit. Rows are compared on all
        columns, preserving duplicates; pass ``key`` if they contain floating-point sums. The table
        is partitioned by ingestion date, so a retry scans only the days since the first attempt.
        """
        batch_key = f"{self.stream}-{self.number}"
        input_columns = set(df.columns) - {"landed_at"}
        df = df.select(
            *(name for name in table.spec.schema.names if name in input_columns)
        )
        if self.first_tried:
            recent_df = table.scan().filter(
                F.col(table.spec.day_column) >= self.first_tried
            )
            written_df = recent_df.filter(F.col("batch_key") == batch_key).select(
                *df.columns
            )
            df = (
                df.join(written_df, list(key), "left_anti")
                if key
                else df.exceptAll(written_df)
            )
        return table.append(df.withColumn("batch_key", F.lit(batch_key)))

    def carried(self, template_df: DataFrame) -> DataFrame:
        """Read the rows the previous batch saved with ``carry``, using ``template_df``'s schema."""
        if self.number == 0:
            return template_df.limit(0)
        reader = template_df.sparkSession.read.schema(template_df.schema)
        return reader.parquet(f"{self._slot(self.number - 1)}/rows")

    def with_carried(self, df: DataFrame) -> DataFrame:
        return df.unionByName(self.carried(df))

    def carry(self, df: DataFrame) -> None:
        """Save ``df`` as state for the next batch. Rows not included are evicted."""
        df.write.mode("overwrite").parquet(f"{self._slot(self.number)}/rows")

    def recall(self, name: str, initial: Any) -> Any:
        """Return the small state value the previous batch saved with ``remember``.

        The first batch gets ``initial``.
        """
        return self._note(name, self.number - 1).read() if self.number else initial

    def remember(self, name: str, value: Any) -> None:
        self._note(name, self.number).write(value)

    def advance_clock(self, time_col: str) -> tuple[int, int]:
        """Update the running max of ``time_col`` and return (previous, current) in microseconds."""
        previous_max = self.recall(time_col, MIN_TIMESTAMP_SENTINEL)
        current_max = self.rows.agg(
            F.greatest(F.max(F.unix_micros(time_col)), F.lit(previous_max))
        ).first()[0]
        self.remember(time_col, current_max)
        return previous_max, current_max

    def _note(self, name: str, batch_id: int) -> StateFile:
        return StateFile(self.rows.sparkSession, f"{self._slot(batch_id)}/{name}.json")

    def _slot(self, batch_id: int) -> str:
        # Two state directories are enough: a batch starts only after the previous one commits.
        return f"{self.folder}/carried/{batch_id % 2}"


def stream_folder(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.location}/_streams/{name}"


def run_stream(
    warehouse: Warehouse,
    name: str,
    source: DataFrame,
    handle: Callable[[MicroBatch], None],
    every: str | None = None,
) -> None:
    """Call ``handle`` on each micro-batch of ``source``, resuming from the checkpoint for ``name``.

    Returns once all available data is processed. If ``every`` is a trigger interval such as
    ``"1 minute"``, runs until the query is stopped. A backlog is split into batches in no
    particular order; see ``run_in_order`` for jobs that require ordering.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            handle(MicroBatch.start(warehouse, name, batch_id, batch_df))

    writer = source.writeStream.foreachBatch(process_batch).queryName(
        f"{warehouse.namespace}.{name}"
    )
    checkpoint = f"{stream_folder(warehouse, name)}/checkpoint"
    _with_trigger(writer, every).option(
        "checkpointLocation", checkpoint
    ).start().awaitTermination()


def _with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
