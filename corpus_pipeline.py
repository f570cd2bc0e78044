"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
all of ``docs``. All but the last preserve the input columns, including extra ones. Empty input
produces empty output. Set ``spark.assayhouse.pii.secret`` before running this on real data.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from assayhouse.llm import decontamination, language, mixing, pii, simhash
from assayhouse.llm.queries import STANDARD_MIX, session_secret
from assayhouse.llm.tables import BENCHMARK, DOCUMENTS, read_table
from assayhouse.sources.scratch import materialize_steps


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language found in ``lang``.

    Rows with a null ``lang`` are classified like any other. If ``lang`` is null in every row, there
    are no language profiles to match, and every document containing a letter is kept.
    """
    return language.keep_known_languages(docs, language.fit_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) per SimHash group, removing exact copies too."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows, text lengths and nulls."""
    return pii.pseudonymize(docs, session_secret(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to the standard mix, adding a ``copy`` number. Null counts as a source."""
    return mixing.mix_sources(docs, STANDARD_MIX)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", pseudonymize),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet and deleted once the next one is written.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    *_, mixed_df = materialize_steps(read_table(spark, sf_dir, DOCUMENTS), steps)
    return mixed_df
