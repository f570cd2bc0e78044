"""Corpus table schemas and conventions shared by all corpus operators.

A corpus is any DataFrame with an integer ``doc_id`` column and a ``text`` column. Per-document
operators add their output columns to the input, overwriting columns with the same name.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.schemas import BIGINT, STRING, TableSpec, optional

_MAX_ID = 2**63 - 1

DOCUMENTS = TableSpec(
    "documents",
    (
        optional("doc_id", BIGINT),
        optional("text", STRING),
        optional("lang", STRING),
        optional("source", STRING),
        optional("n_chars", BIGINT),
    ),
)
BENCHMARK = TableSpec(
    "benchmark", (optional("item_id", BIGINT), optional("text", STRING))
)
LABELS = TableSpec(
    "labels",
    (
        optional("doc_id", BIGINT),
        optional("quality", BIGINT),
        optional("toxic", BIGINT),
    ),
)
CONVERSATIONS = TableSpec(
    "conversations",
    (
        optional("conv_id", BIGINT),
        optional("turn", BIGINT),
        optional("role", STRING),
        optional("text", STRING),
    ),
)


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the columns declared in ``spec``, keeping the types stored in the Parquet files."""
    df = spark.read.parquet(f"{data_dir}/{spec.name}.parquet")
    return df.select(*spec.schema.names)


def sortable_id() -> Column:
    """Return ``doc_id`` as a sort key that orders nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))


def document_key(*extra_cols: str) -> Column:
    """Build a compact key ordered by ID, with a content hash to disambiguate shared or null IDs."""
    return F.struct(
        sortable_id().alias("id"), F.xxhash64("text", *extra_cols).alias("content")
    )


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def join_by_document_key(
    docs: DataFrame, results: DataFrame, *extra_cols: str
) -> DataFrame:
    """Deduplicate ``docs`` by document key and inner join ``results``, adding its non-key columns.

    ``results`` must be unique on ``id`` and ``content``, the fields of ``document_key(*extra_cols)``.
    The deduplication and the join use the same keys, so the texts are shuffled only once.
    """
    key_aliases = {"id": temp_column_name(), "content": temp_column_name()}
    keyed_docs = docs.withColumns(
        {name: document_key(*extra_cols)[field] for field, name in key_aliases.items()}
    )
    join_keys = list(key_aliases.values())
    return (
        keyed_docs.dropDuplicates(join_keys)
        .join(results.withColumnsRenamed(key_aliases), join_keys)
        .drop(*join_keys)
    )


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into columns, evaluating it only once regardless of downstream filters."""
    temp_col = temp_column_name()
    with_struct = df.withColumn(temp_col, struct_col)
    field_names = with_struct.schema[temp_col].dataType.names
    return (
        with_struct.drop(*field_names)
        .select("*", F.inline_outer(F.array(temp_col)))
        .drop(temp_col)
    )
