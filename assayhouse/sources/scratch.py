"""Scratch space for intermediate results, on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from assayhouse.sources.files import ManagedFolder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. It is removed when Spark exits."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = f"file://{tempfile.gettempdir()}"
    return _application_folder(sc.applicationId, shared_dir)


@cache
def _application_folder(application_id: str, shared: str) -> str:
    folder = ManagedFolder(
        SparkSession.active(), shared, f"assayhouse-{application_id}-"
    )
    folder.remove_at_exit()
    return folder.path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in scratch space."""
    return f"{_workspace.get() or scratch_root(spark)}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet at a new path and read them back.

    This truncates the lineage, enables column pruning in later passes, and gives Spark accurate
    size statistics for choosing between a broadcast and a shuffle. The upstream shuffle files are
    no longer needed, so they are deleted immediately instead of at garbage collection.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "step")
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all scratch data materialized within the block on exit.

    Yields a function that materializes a result in the parent scope, so it outlives the block.
    """
    parent_dir = _workspace.get() or scratch_root(spark)
    folder = ManagedFolder(spark, parent_dir, "work-")
    token = _workspace.set(folder.path)
    try:
        yield lambda rows: materialize(rows, f"{parent_dir}/result-{uuid4().hex}")
    finally:
        _workspace.reset(token)
        folder.remove()


def materialize_steps(
    rows: DataFrame,
    steps: Sequence[Callable[[DataFrame], DataFrame]],
    output_path: str | None = None,
) -> Iterator[DataFrame]:
    """Apply ``steps`` in order and yield each materialized result.

    The final result is written to ``output_path``, if given. A step's scratch files are deleted
    when it finishes, and its result once the next one is written. At most two results are stored
    at a time, and only the latest is safe to read.
    """
    spark, previous_folder = rows.sparkSession, None
    for step_number, step in enumerate(steps, 1):
        folder = ManagedFolder(
            spark, _workspace.get() or scratch_root(spark), "result-"
        )
        path = (
            output_path
            if output_path and step_number == len(steps)
            else f"{folder.path}/rows"
        )
        with workspace(spark):
            rows = materialize(step(rows), path)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
        yield rows


@contextmanager
def temporary_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files on exit, so long-running jobs do not leak storage."""
    folder = ManagedFolder(rows.sparkSession, scratch_root(rows.sparkSession), "copy-")
    try:
        yield materialize(rows, f"{folder.path}/rows")
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
