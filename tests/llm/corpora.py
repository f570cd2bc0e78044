"""Helpers for building test corpora. All texts, names and numbers in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from assayhouse.llm.tables import DOCUMENTS
from tests.rows import create_arrow_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two\twords",
    "ÉCOLE école no\u00a0break \x1c \x85 \u2028 nul\x00byte 日本語 😀😀",
    "12345 !!! ...",
]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from tuples of its leading columns: id, text, language, source."""
    return spark.createDataFrame(create_arrow_table(DOCUMENTS, list(rows))).repartition(
        partitions
    )


def create_labels_df(spark: SparkSession, labels: list[tuple]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int64()})
    rows = [dict(zip(schema.names, row)) for row in labels]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [tuple(row[name] for name in columns) for row in rows]
