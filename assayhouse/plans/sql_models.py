"""Gold tables as SQL models over Silver, for teams that would rather maintain SQL than Python.

Each model is a ``<table>.sql`` file, in which ``IDENTIFIER(:silver)`` resolves to the target
namespace's Silver table. To customize the models, copy the ``models`` directory and pass its path.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.operators.schema_checks import check_columns
from assayhouse.plans.refresh import refresh_silver
from assayhouse.schemas import GOLD_BY_TYPE, GOLD_HOURLY, KNOWN_TYPES, SILVER, TableSpec
from assayhouse.sources.inputs import scan_bronze
from assayhouse.sources.scratch import materialize
from assayhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BUILT_IN_MODELS = Path(__file__).with_name("models")

# Each model's table spec and unique key columns.
MODEL_KEYS = (
    (GOLD_BY_TYPE, ("transaction_type",)),
    (GOLD_HOURLY, ("transaction_type", "hour_window")),
)


class ModelValidationError(ValueError):
    """Raised when a model's output fails a test that blocks publishing."""


def build_models(warehouse: Warehouse, models_dir: Path = BUILT_IN_MODELS) -> None:
    """Build and test both models, and publish them only if both pass.

    A duplicate key or a null in a required field fails the build. An unknown transaction type is a
    data issue rather than a model bug, so it logs a warning and its rows are kept.
    """
    silver_name = warehouse.existing(SILVER).name
    validated_models = []
    for spec, key_cols in MODEL_KEYS:
        query = (models_dir / f"{spec.name}.sql").read_text(encoding="utf-8")
        df = materialize(warehouse.spark.sql(query, {"silver": silver_name}))
        _check_model(df, spec, key_cols)
        validated_models.append((spec, df))
    for spec, df in validated_models:
        warehouse.table(spec).overwrite(df)


def gold_sql_models(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish Silver and both models, and return the model rows with a ``type_accepted`` flag."""
    warehouse = Warehouse.open(spark, namespace)
    refresh_silver(warehouse, scan_bronze(spark, data_dir))
    build_models(warehouse)
    by_type, hourly = (
        warehouse.table(spec).read().select(F.lit(spec.name).alias("model"), "*")
        for spec, _ in MODEL_KEYS
    )
    combined = by_type.unionByName(hourly, allowMissingColumns=True)
    return combined.withColumn("type_accepted", _has_accepted_type())


def _has_accepted_type() -> Column:
    return F.col("transaction_type").isin(*KNOWN_TYPES)


def _check_model(df: DataFrame, spec: TableSpec, key_cols: Sequence[str]) -> None:
    check_columns(df.schema, spec)
    failures = df.agg(
        (F.count("*") - F.count_distinct(F.struct(*key_cols))).alias("repeated_keys"),
        sum(F.count_if(F.isnull(name)) for name in spec.required_names).alias(
            "missing_values"
        ),
        F.count_if(~_has_accepted_type()).alias("unknown_types"),
    ).first()
    if failures.repeated_keys or failures.missing_values:
        raise ModelValidationError(
            f"model {spec.name} failed its tests: {failures.asDict()}"
        )
    if failures.unknown_types:
        log.warning(
            "model %s has %d rows of unknown types", spec.name, failures.unknown_types
        )
