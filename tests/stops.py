"""Fault injection helpers that simulate cluster failures during table writes."""

from __future__ import annotations

import shutil
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest

from assayhouse.sources.warehouse import Table

INTERRUPT_MESSAGE = "stopped by the test"


def get_table_dir(table: Table) -> Path:
    return Path(urlparse(table.path).path)


def files_by_day(table: Table) -> dict[str, set[str]]:
    partition_files = {}
    for file in get_table_dir(table).glob("*=*/*.parquet"):
        partition_files.setdefault(file.parent.name.partition("=")[2], set()).add(
            file.name
        )
    return partition_files


def run_with_interruptions(job: Callable[[], object]) -> int:
    """Retry a job until it completes, injecting one failure after its first write to each table.

    Returns the number of injected failures.
    """
    original_insert = Table._insert
    interrupted_tables = set()

    def insert_then_fail(table, target, rows):
        original_insert(table, target, rows)
        if table.name not in interrupted_tables:
            interrupted_tables.add(table.name)
            raise RuntimeError(INTERRUPT_MESSAGE)

    with patch.object(Table, "_insert", insert_then_fail):
        while True:
            try:
                job()
            except Exception as error:
                if INTERRUPT_MESSAGE not in str(error):
                    raise
            else:
                return len(interrupted_tables)


@contextmanager
def stopped_in_mid_commit(table: Table, day: str) -> Iterator[None]:
    """Fail the next write to a table after deleting the `day` partition but before rewriting it."""
    original_insert = Table._insert

    def delete_partition_then_fail(written_table, target, rows):
        if written_table.name != table.name:
            return original_insert(written_table, target, rows)
        shutil.rmtree(get_table_dir(table) / f"{table.spec.day_column}={day}")
        raise RuntimeError(INTERRUPT_MESSAGE)

    with patch.object(Table, "_insert", delete_partition_then_fail), pytest.raises(
        Exception, match=INTERRUPT_MESSAGE
    ):
        yield


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily zero-fill files so that any job that reads them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        assert file.exists()
        file.write_bytes(content)
