"""Process a stream in timestamp order, regardless of how the source batches a backlog.

Sources split a large backlog by size rather than time, so an early row can be in the last batch.
The whole backlog is therefore spooled to storage first, partitioned by time span. The spans are
then processed oldest first, one per micro-batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from assayhouse.functions.times import DAY, period_number
from assayhouse.sources.files import DurableStateFile
from assayhouse.sources.warehouse import Warehouse
from assayhouse.streaming.runner import MicroBatch, run_stream, stream_folder

# Session config for the maximum days of backlog per micro-batch. It does not affect results.
SPAN_DAYS_SETTING = "spark.assayhouse.stream.spanDays"
_SPAN_DAYS = 7


@dataclass
class _SpoolState:
    """Spool progress. ``spooled`` maps each source batch ID to its unprocessed spans."""

    spooled: dict[str, list[int]] = field(default_factory=dict)
    is_complete: bool = False
    next_batch: int = 0


def run_in_order(
    warehouse: Warehouse,
    name: str,
    source: DataFrame,
    order: Column | str,
    handle: Callable[[MicroBatch], None],
    every: str | None = None,
) -> None:
    """Like ``run_stream``, but pass batches to ``handle`` ordered by the ``order`` timestamp.

    A row can be out of order only if it arrives after later rows have been processed.
    """
    spark = warehouse.spark
    stream_dir = stream_folder(warehouse, name)
    span_micros = round(float(spark.conf.get(SPAN_DAYS_SETTING, str(_SPAN_DAYS))) * DAY)
    progress_file = DurableStateFile(spark, f"{stream_dir}/progress")
    progress = _SpoolState(**progress_file.read() or {})

    def get_spool_path(batch_id: str) -> str:
        # Each backlog overwrites the previous one, so the spool does not grow.
        return f"{stream_dir}/spool/{list(progress.spooled).index(batch_id)}"

    def spool_batch(batch: MicroBatch) -> None:
        batch_id = str(batch.number)
        observation = Observation()
        progress.spooled.setdefault(batch_id, [])
        spool_df = batch.rows.withColumn("span", period_number(order, span_micros))
        writer = spool_df.observe(
            observation, F.collect_set("span").alias("spans")
        ).write.partitionBy("span")
        writer.option("partitionOverwriteMode", "static").parquet(
            get_spool_path(batch_id), "overwrite"
        )
        progress.spooled[batch_id] = observation.get["spans"]
        progress_file.write(asdict(progress))

    def process_spool() -> None:
        progress.is_complete = True
        progress_file.write(asdict(progress))
        for span_id in sorted(set().union(*progress.spooled.values())):
            batch_ids = [
                batch_id
                for batch_id, spans in progress.spooled.items()
                if span_id in spans
            ]
            paths = [
                f"{get_spool_path(batch_id)}/span={span_id}" for batch_id in batch_ids
            ]
            span_df = spark.read.schema(source.schema).parquet(*paths)
            handle(MicroBatch.start(warehouse, name, progress.next_batch, span_df))
            for batch_id in batch_ids:
                progress.spooled[batch_id].remove(span_id)
            progress.next_batch += 1
            progress_file.write(asdict(progress))
        progress.spooled, progress.is_complete = {}, False
        progress_file.write(asdict(progress))

    if progress.is_complete:
        process_spool()
    while True:
        start_time = time.monotonic()
        run_stream(warehouse, f"{name}_intake", source, spool_batch)
        process_spool()
        if not every:
            return
        time.sleep(
            max(
                _parse_interval_seconds(warehouse, every)
                - (time.monotonic() - start_time),
                0,
            )
        )


def _parse_interval_seconds(warehouse: Warehouse, interval: str) -> float:
    trigger = (
        warehouse.spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
            interval
        )
    )
    return trigger.intervalMs() / 1000
