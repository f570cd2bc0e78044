"""Sinks for writing tables outside the namespace through any Spark data source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assayhouse.operators.schema_checks import check_rows
from assayhouse.schemas import TableSpec

# By default, Spark's text formats truncate timestamps to milliseconds, and CSV trims every string.
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_TEXT_FORMATS = {
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "multiLine": "true",
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass(frozen=True)
class Sink:
    """A data source format, its options, and a mapping from table name to destination.

    The destination is passed in the option named by ``destination_option``: ``path`` for files,
    ``dbtable`` for JDBC, or a connector-specific name.

    Values round-trip unchanged, with one exception in Spark's ORC files: timestamps on the ten days
    skipped by the Gregorian calendar reform in October 1582 are read back as October 15.
    """

    format: str
    destinations: Mapping[str, str]
    options: Mapping[str, str] = field(default_factory=dict)
    destination_option: str = "path"

    def overwrite(self, tables: Mapping[TableSpec, DataFrame]) -> None:
        """Validate all tables, then overwrite each one with only its declared columns.

        Each DataFrame is evaluated twice, so it should be materialized first.
        """
        options = {spec: self._options(spec) for spec in tables}
        for spec, df in tables.items():
            check_rows(df, spec)
        for spec, df in tables.items():
            writer = (
                df.select(*spec.names)
                .write.format(self.format)
                .options(**options[spec])
            )
            writer.mode("overwrite").save()

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read a table back from the sink."""
        reader = spark.read.format(self.format).options(**self._options(spec))
        if self.format in _TEXT_FORMATS:
            reader = reader.schema(StructType(list(spec.columns)))
        return reader.load()

    def _options(self, spec: TableSpec) -> dict[str, str]:
        if spec.name not in self.destinations:
            raise ValueError(f"the sink has no destination for {spec.name}")
        destination = {self.destination_option: self.destinations[spec.name]}
        return {**_TEXT_FORMATS.get(self.format, {}), **self.options, **destination}
