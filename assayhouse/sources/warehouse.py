"""A namespace of Parquet tables in the Spark catalog.

Tables are external, with one folder each, so a session without a persistent metastore can
rediscover them by opening the namespace. Concurrent appends to a table are safe; any other write
needs exclusive access to the day partitions it modifies.

On a large cluster, each day partition of a merge target is split into buckets by ID hash. A merge
then reads and rewrites only the buckets of the incoming IDs.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from assayhouse.functions.times import utc_date
from assayhouse.operators.schema_checks import check_columns, refusing_nulls
from assayhouse.schemas import STRING, TableSpec, optional
from assayhouse.session import fits_one_partition, shuffle_partitions
from assayhouse.sources import files
from assayhouse.sources.feeds import stream_reader
from assayhouse.sources.key_ranges import KeyRanges
from assayhouse.sources.scratch import scratch_root, temporary_copy

DEFAULT_NAMESPACE = "banking"

# Spark makes every Parquet column nullable, so this table property lists the required ones.
REQUIRED_PROPERTY = "required_columns"

# UTC days as YYYY-MM-DD strings, because dirty rows can have years outside Python's date range.
Days = Collection[str]
# Either whole day partitions, or individual buckets formatted as YYYY-MM-DD/bucket.
Partitions = Collection[str]

# Spark's partition name for rows with a null day.
_NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Session config for a new table's ID buckets per day. The default scales with cluster size.
BUCKETS_SETTING = "spark.assayhouse.merge.buckets"
_SHUFFLE_PARTITIONS_PER_BUCKET = 200
_BUCKET = "id_bucket"


class MissingTableError(LookupError):
    """Raised when a job reads a table that does not exist in the namespace."""


class Warehouse:
    """A catalog namespace and its tables. The namespace is created if it does not exist."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str = DEFAULT_NAMESPACE,
        location: str | None = None,
    ) -> None:
        if not re.fullmatch(r"\w+", namespace, re.ASCII):
            raise ValueError(
                f"a namespace has only letters, digits and underscores: {namespace!r}"
            )
        create_sql = f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`"
        if location:
            location = files.qualify_path(spark, location)
            spark.sql(f"{create_sql} LOCATION :path", {"path": location})
        else:
            spark.sql(create_sql)
        self.spark = spark
        self.namespace = namespace
        self.location = unquote(spark.catalog.getDatabase(f"`{namespace}`").locationUri)
        if location and location != files.qualify_path(spark, self.location):
            raise ValueError(f"{namespace} exists already, at {self.location}")
        self._tables: dict[str, Table] = {}

    @classmethod
    def open(cls, spark: SparkSession, namespace: str | None = None) -> Warehouse:
        """Open ``namespace`` if given; otherwise create a temporary, application-scoped one."""
        if namespace:
            return cls(spark, namespace)
        namespace = f"scratch_{uuid4().hex}"
        return cls(spark, namespace, f"{scratch_root(spark)}/{namespace}")

    def qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def has(self, spec: TableSpec) -> bool:
        folder_exists = files.exists(self.spark, f"{self.location}/{spec.name}")
        return folder_exists or self.spark.catalog.tableExists(
            self.qualified(spec.name)
        )

    def table(self, spec: TableSpec) -> Table:
        """Get or create the table for ``spec``, preserving any existing rows."""
        if spec.name not in self._tables:
            table = Table(self, spec)
            table.create()
            self._tables[spec.name] = table
        return self._tables[spec.name]

    def existing(self, spec: TableSpec) -> Table:
        """Return an existing table or raise, so a mistyped namespace is not read as empty."""
        if not self.has(spec):
            raise MissingTableError(f"{self.namespace} has no table {spec.name}")
        return self.table(spec)

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(spec)
        table.overwrite(df)
        return table.read()

    def publish_view(self, name: str, query: str) -> DataFrame:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self.spark.table(self.qualified(name))


class Table:
    """An external Parquet table with schema enforcement.

    Every write is validated against the declared columns, types and not-null constraints. An
    invalid write raises ``SchemaViolationError`` and leaves the table unchanged.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec) -> None:
        self.spark = warehouse.spark
        self.spec = self._declared = spec
        self.name = warehouse.qualified(spec.name)
        self.path = f"{warehouse.location}/{spec.name}"
        self.staging_path = f"{warehouse.location}/_staging/{spec.name}"
        self.unfinished_rewrite = files.StateFile(
            self.spark, f"{self.staging_path}/unfinished.json"
        )
        self._layout = files.DurableStateFile(
            self.spark, f"{warehouse.location}/_layout/{spec.name}"
        )
        stats_file = files.StateFile(
            self.spark, f"{warehouse.location}/_key_ranges/{spec.name}.json"
        )
        self._key_ranges = KeyRanges(stats_file, self.scan, spec.day_column)
        self.buckets = 1
        self.added_columns: list[str] = []

    def create(self) -> None:
        """Register the table in the catalog and recover any existing partitions."""
        folder_existed = files.exists(self.spark, self.path)
        if layout := self._layout.read():
            self._adopt(**layout)
        elif self.spec.bucket_by and not folder_existed:
            default_buckets = (
                shuffle_partitions(self.spark) // _SHUFFLE_PARTITIONS_PER_BUCKET
            )
            self._change_layout(
                max(int(self.spark.conf.get(BUCKETS_SETTING, str(default_buckets))), 1),
                [],
            )
        files.make_folder(self.spark, self.path)
        types = {
            field.name: field.dataType.simpleString() for field in self.spec.schema
        }
        partition_types = self._partition_types()
        columns_ddl = ", ".join(
            f"`{name}` {dtype}" for name, dtype in (types | partition_types).items()
        )
        self.spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet
            {f"PARTITIONED BY ({', '.join(partition_types)})" if partition_types else ""}
            LOCATION :path
            TBLPROPERTIES ('{REQUIRED_PROPERTY}' = '{",".join(self.spec.required_names)}')
            """,
            {"path": self.path},
        )
        for name in self.added_columns:
            if name not in self.spark.table(self.name).columns:
                self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMN `{name}` string")
        if partition_types and folder_existed:
            self.spark.catalog.recoverPartitions(self.name)

    def recreate(self) -> None:
        """Drop the table and recreate it empty from its spec."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self._key_ranges.forget()
        self.create()
        # Dropping an external table leaves its files, so the new table must also be truncated.
        with self._as_stored(self._no_rows()) as empty_df:
            self._insert(
                f"OVERWRITE {self.name} WITH (partitionOverwriteMode = 'static')",
                empty_df,
            )
        self.unfinished_rewrite.clear()

    def add_column(self, name: str) -> None:
        """Permanently add a nullable string column. Does nothing if it was already added."""
        if name in self.added_columns:
            return
        existing_columns = {column.lower() for column in self.scan().columns}
        if (
            not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII)
            or name.lower() in existing_columns
        ):
            raise ValueError(f"{name!r} cannot be a new column of {self.name}")
        self._change_layout(self.buckets, [*self.added_columns, name])
        self.create()

    def partitions(self) -> set[str]:
        """Return a partitioned table's partition names: ``day``, or ``day/bucket`` if bucketed."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {re.sub(r"\w+=", "", row.partition) for row in partition_rows}

    def days(self) -> set[str]:
        return get_partition_days(self.partitions())

    def day_of_row(self, prefix: str = "") -> Column:
        """Return a row's partition date. ``prefix`` is the path to a row nested in a struct."""
        if not self.spec.day_of:
            return F.col(prefix + self.spec.day_column)
        return utc_date(self.time_of_row(prefix))

    def time_of_row(self, prefix: str = "") -> Column:
        return F.coalesce(*(prefix + name for name in self.spec.day_of))

    def bucket_of_row(self) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(_BUCKET), self.spec.bucket_by), self.buckets
        ).cast("int")

    def partition_of_row(self, prefix: str = "") -> Column:
        """Return a row's partition name, in the format used by ``partitions``."""
        day = F.coalesce(
            self.day_of_row(prefix).cast("string"), F.lit(_NULL_DAY_PARTITION)
        )
        return F.concat_ws("/", day, self.bucket_of_row()) if self.buckets > 1 else day

    def scanned_partition(self) -> Column:
        """Return the partition name of a row from ``scan`` without reading any data columns."""
        return F.concat_ws("/", *self._partition_types())

    def row_is_in(self, partitions: Partitions) -> Column:
        """Return a predicate matching stored or incoming rows in the given days or buckets."""
        if get_partition_days(partitions) == set(partitions):
            return _is_in_days(self.day_of_row(), partitions)
        return self.partition_of_row().isin(sorted(partitions))

    def refresh(self) -> None:
        """Invalidate the cached file listing, which may be stale after another session's write."""
        self.spark.catalog.refreshTable(self.name)

    def scan(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table or the given partitions, including the partition columns."""
        df = self.spark.table(self.name)
        if partitions is None:
            return df
        df = df.filter(
            _is_in_days(F.col(self.spec.day_column), get_partition_days(partitions))
        )
        if get_partition_days(partitions) == set(partitions):
            return df
        return df.filter(self.scanned_partition().isin(sorted(partitions)))

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the table's declared, load and added columns."""
        return self.scan(partitions).select(*self.spec.schema.names)

    def stream(self) -> DataFrame:
        """Stream the table's files. Rows that compaction moves to a new file are redelivered."""
        reader = stream_reader(self.spark).schema(self.spec.schema)
        return reader.options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        ).parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table, keeping the old rows until ``df`` is fully computed and validated."""
        if self.spec.day_column:
            self.replace_days(df, self.days())
            self.unfinished_rewrite.clear()
            return
        # Spark truncates an unpartitioned table before it computes the new rows.
        with self._as_stored(df) as output_df, temporary_copy(
            output_df
        ) as validated_df:
            self._insert(f"OVERWRITE {self.name}", validated_df)

    def replace_days(
        self, df: DataFrame, partitions: Partitions, arrange: bool = True
    ) -> None:
        """Overwrite the given days or buckets with ``df``.

        Every row must belong to ``partitions`` or to a new partition. Spark's dynamic overwrite
        skips partitions that receive no rows, so those are dropped afterwards. An interrupted
        write can lose the old rows; use ``DayRewrite`` if the new rows depend on them. If
        ``arrange`` is false, ``df`` is written without repartitioning.
        """
        target = f"OVERWRITE {self.name} WITH (partitionOverwriteMode = 'dynamic')"
        requested = set(partitions)
        self._key_ranges.forget(get_partition_days(requested))
        existing = self.partitions() if requested else ()
        to_replace = {
            name for name in existing if requested & {name, *get_partition_days([name])}
        }
        observation = Observation()
        written_partitions = F.collect_set(self.partition_of_row()).alias("partitions")
        with self._as_stored(df, arrange) as output_df:
            self._insert(
                target,
                (
                    output_df.observe(observation, written_partitions)
                    if to_replace
                    else output_df
                ),
            )
        if to_replace:
            self.drop_partitions(to_replace - set(observation.get["partitions"]))

    def drop_partitions(self, partitions: Collection[str]) -> None:
        """Truncate a subset of ``partitions()`` and drop them from the catalog in one statement.

        If all of a day's buckets are dropped, the day is truncated in a single write.
        """
        if not partitions:
            return
        self._key_ranges.forget(get_partition_days(partitions))
        whole_days = get_partition_days(partitions) - get_partition_days(
            self.partitions() - set(partitions)
        )
        buckets = {
            name for name in partitions if not get_partition_days([name]) <= whole_days
        }
        types = self._partition_types()
        empty_df = self._no_rows().withColumns(
            {key: F.lit(None).cast(types[key]) for key in types}
        )
        target = f"OVERWRITE {self.name} WITH (partitionOverwriteMode = 'static')"
        for partition in whole_days | buckets:
            static_columns = list(types)[: partition.count("/") + 1]
            self._insert(
                f"{target} {self._partition_clause(partition)}",
                empty_df.drop(*static_columns),
            )
        clauses = ", ".join(map(self._partition_clause, partitions))
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}")

    def drop_days_before(self, cutoff_day: int) -> None:
        """Drop partitions dated before ``cutoff_day``, given in days since the epoch."""
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.name}")
        name = F.regexp_replace("partition", r"\w+=", "")
        is_expired = (
            F.unix_date(F.substring_index(name, "/", 1).try_cast("date")) < cutoff_day
        )
        self.drop_partitions(
            [row[0] for row in partitions_df.filter(is_expired).select(name).collect()]
        )

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the row count. ``landed_at`` defaults to the current time."""
        needs_landed_at = (
            "landed_at" in self.spec.day_of and "landed_at" not in df.columns
        )
        if needs_landed_at:
            df = df.withColumn("landed_at", F.current_timestamp())
        else:
            self._key_ranges.forget()
        observation = Observation()
        # By default all appends share one job attempt folder, so each would commit files left by a
        # killed append and delete the pending output of a concurrent one.
        attempt_folder = files.ManagedFolder(self.spark, f"{self.path}/_temporary")
        target = (
            f"INTO {self.name} WITH ('mapreduce.job.application.attempt.id' = '{attempt_folder.number}', "
            "'mapreduce.fileoutputcommitter.algorithm.version' = '1', "
            "'mapreduce.fileoutputcommitter.cleanup.skipped' = 'true')"
        )
        try:
            with self._as_stored(df, arrange=not needs_landed_at) as output_df:
                self._insert(
                    target, output_df.observe(observation, F.count("*").alias("rows"))
                )
        finally:
            attempt_folder.remove()
        if not needs_landed_at:
            # Another job may have computed key ranges for a past day during this write.
            self._key_ranges.forget()
        return observation.get["rows"]

    def append_new(self, df: DataFrame, key: str, days: Days | None = None) -> int:
        """Idempotently append the rows whose unique ``key`` is not already in the table.

        Only days whose key range overlaps the incoming keys are scanned, so monotonically
        increasing IDs skip old files. Pass ``days`` if you know where any duplicates would be.
        """
        if existing_days := self.days():
            self.refresh()
            min_key, max_key = df.agg(F.min(key), F.max(key)).first()
            if min_key is None:
                days = ()
            elif days is None:
                days = self._key_ranges.overlapping(
                    existing_days, key, min_key, max_key
                )
            existing_keys_df = (
                self.read(days).select(key).filter(F.col(key).between(min_key, max_key))
            )
            df = df.join(existing_keys_df.distinct(), key, "left_anti")
        return self.append(df)

    def _adopt(self, buckets: int, added_columns: list[str]) -> None:
        self.buckets, self.added_columns = buckets, added_columns
        added_fields = tuple(optional(name, STRING) for name in added_columns)
        self.spec = replace(
            self._declared, load_columns=self._declared.load_columns + added_fields
        )

    def _change_layout(self, buckets: int, added_columns: list[str]) -> None:
        self._layout.write({"buckets": buckets, "added_columns": added_columns})
        self._adopt(buckets, added_columns)

    def _partition_types(self) -> dict[str, str]:
        types = {self.spec.day_column: "date"} if self.spec.day_column else {}
        return types | {_BUCKET: "int"} if self.buckets > 1 else types

    def _partition_clause(self, partition: str) -> str:
        """Build the PARTITION clause for a day or bucket. A whole day leaves the bucket dynamic."""
        terms = list(self._partition_types())
        for level, value in enumerate(partition.split("/")):
            terms[level] += (
                " = NULL" if value == _NULL_DAY_PARTITION else f" = '{value}'"
            )
        return f"PARTITION ({', '.join(terms)})"

    @contextmanager
    def _as_stored(self, df: DataFrame, arrange: bool = True) -> Iterator[DataFrame]:
        """Yield ``df`` conformed to the table schema, to be written within the block.

        Missing optional columns are filled with nulls.
        """
        spec, input_columns = self.spec, set(df.columns)
        missing_fields = [
            field
            for field in spec.schema
            if field.nullable and field.name not in input_columns
        ]
        padded_df = df.select("*", *map(_null_column, missing_fields))
        check_columns(padded_df.schema, spec)
        with refusing_nulls(padded_df.select(*spec.schema.names), spec) as output_df:
            if spec.day_of:
                output_df = output_df.withColumn(spec.day_column, self.day_of_row())
            if self.buckets > 1:
                output_df = output_df.withColumn(_BUCKET, self.bucket_of_row())
            partition_columns = self._partition_types()
            if not (partition_columns and arrange):
                yield output_df
            elif spec.is_summary or fits_one_partition(df):
                # File creation dominates small writes, and a rebalance would run it in one task.
                yield output_df.repartition(
                    self.spark.sparkContext.defaultParallelism, *partition_columns
                )
            else:
                # Rebalance so that small partitions get one file and large ones are split.
                yield output_df.hint("rebalance", *partition_columns)

    def _no_rows(self) -> DataFrame:
        return self.spark.range(0).select(*map(_null_column, self.spec.schema))

    def _insert(self, target: str, df: DataFrame) -> None:
        # Use SQL because DataFrameWriter.insertInto does not pass options on to the table.
        df.sparkSession.sql(f"INSERT {target} BY NAME SELECT * FROM {{rows}}", rows=df)
        # Streaming queries write through a separate session, so refresh this one.
        self.refresh()


def get_partition_days(partitions: Partitions) -> set[str]:
    return {partition.partition("/")[0] for partition in partitions}


def distinct_days(df: DataFrame, *date_exprs: Column) -> set[str]:
    """Collect the distinct non-null values of ``date_exprs`` in ``df`` as strings."""
    days_df = (
        df.select(F.explode(F.array(*date_exprs)).alias("day")).dropna().distinct()
    )
    return {row.day for row in days_df.select(F.col("day").cast("string")).collect()}


def _is_in_days(day_col: Column, days: Days) -> Column:
    predicate = day_col.isin(
        [F.expr(f"DATE'{day}'") for day in sorted(days) if day != _NULL_DAY_PARTITION]
    )
    return predicate | day_col.isNull() if _NULL_DAY_PARTITION in days else predicate


def _null_column(field: StructField) -> Column:
    return F.lit(None).cast(field.dataType).alias(field.name)
