"""File system utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import json
import secrets
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


class ManagedFolder:
    """A new, randomly numbered folder. These are the only paths this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        while True:
            self.number = secrets.randbits(31)
            self.path = f"{parent.rstrip('/')}/{prefix}{self.number}"
            if not exists(spark, self.path):
                break
        make_folder(spark, self.path)
        self._file_system, self._hadoop_path = _resolve_hadoop_path(spark, self.path)

    def move_inside(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``. Both paths are relative to this folder."""
        child_path = self._hadoop_path.suffix
        if not self._file_system.rename(
            child_path(f"/{source}"), child_path(f"/{target}")
        ):
            raise OSError(f"cannot move {source} to {target} in {self.path}")

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)


@dataclass(frozen=True)
class StateFile:
    """A small JSON file that persists job state between runs."""

    spark: SparkSession
    path: str

    def read(self) -> Any:
        """Return the stored value, or None if the file is missing or partially written."""
        file_system, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        if not file_system.exists(hadoop_path):
            return None
        stream = file_system.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def write(self, value: Any) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        stream = file_system.create(hadoop_path, True)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def clear(self) -> None:
        if exists(self.spark, self.path):
            self.write(None)


class DurableStateFile:
    """Versioned state that alternates between two files to survive an interrupted write."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._copies = [
            StateFile(spark, f"{base_path}.{slot}.json") for slot in range(2)
        ]

    def read(self) -> Any:
        return self._latest()[1]

    def write(self, value: Any) -> None:
        version = self._latest()[0] + 1
        self._copies[version % 2].write([version, value])

    def _latest(self) -> list:
        return max(
            (copy.read() or [0, None] for copy in self._copies),
            key=lambda entry: entry[0],
        )
