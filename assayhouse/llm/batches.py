"""NumPy text processing in Spark tasks, using size-bounded slices of Arrow batches.

Texts are passed to Python as UTF-8 bytes, with nulls replaced by empty strings. A text is never
split, so task memory depends on the slice size or the longest text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayhouse.llm.tables import with_fields

SLICE_BYTES = 1 << 19
# Fixed per-row overhead added to the text size, which also caps the number of rows per slice.
_ROW_BYTES = 512

Columns = Mapping[str, Any]


def text_bytes() -> Column:
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous row slices whose texts start within ``max_bytes`` of each other."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    _, starts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)
    return map(slice, starts, [*starts[1:], len(texts)])


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch[row_slice] for row_slice in iter_slices(batch["text"]))


def with_batch_columns(
    docs: DataFrame,
    batch_fn: Callable[..., Columns],
    schema: str,
    *args: Column,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns returned by ``batch_fn(texts, *args)``, with one value per input row.

    No shuffle is needed, and the other columns of ``docs`` stay in the JVM.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def annotate_batch(*columns):
        batches = [
            pa.record_batch(
                batch_fn(*(column[row_slice] for column in columns)), arrow_schema
            )
            for row_slice in iter_slices(columns[0], max_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return with_fields(
        docs, F.arrow_udf(annotate_batch, spark_schema)(text_bytes(), *args)
    )


def flat_map_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each slice of ``df`` to zero or more rows. ``text`` must come from ``text_bytes()``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def extract_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(batch_fn(batch), arrow_schema)
            for batch in slice_batches(batches)
        )

    return df.mapInArrow(extract_rows, spark_schema)


def build_list_array(values: Any, row_ids: np.ndarray, num_rows: int) -> pa.ListArray:
    """Group ``values`` into one list per row by ``row_ids``, which must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(num_rows + 1)), values
    )
