"""A data quality gate that blocks a refresh when rule failure rates exceed their thresholds."""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from assayhouse.operators.schema_checks import check_columns
from assayhouse.operators.silver import normalize_timestamp
from assayhouse.plans.refresh import refresh
from assayhouse.quality.expectations import (
    find_failing_rows,
    flag_duplicate_ids,
    build_rule_report,
    transaction_rules,
)
from assayhouse.schemas import (
    BIGINT,
    SILVER,
    STRING,
    TRANSACTION_COLUMNS,
    TRANSACTION_FIELD_NAMES,
    landing_table,
    optional,
    required_field,
)
from assayhouse.sources.scratch import materialize, workspace
from assayhouse.sources.warehouse import Warehouse

GATE_RESULTS = landing_table(
    "gate_results",
    (
        required_field("run_id", STRING),
        required_field("rule_name", STRING),
        required_field("checked_rows", BIGINT),
        required_field("failed_rows", BIGINT),
        required_field("outcome", STRING),
    ),
)
GATE_FAILURES = landing_table(
    "gate_failures",
    (
        required_field("run_id", STRING),
        *(optional(column.name, column.dataType) for column in TRANSACTION_COLUMNS),
        required_field("broken_rules", ArrayType(STRING)),
    ),
)

# Maps each blocking rule to its maximum allowed failure rate.
Limits = Mapping[str, float]


class QualityGateError(RuntimeError):
    """Too many rows failed a blocking rule, so nothing was published."""

    def __init__(self, run_id: str, rules: list[str]) -> None:
        super().__init__(f"run {run_id} is blocked by {', '.join(rules)}")
        self.rules = rules


def check_quality_gate(
    warehouse: Warehouse, bronze: DataFrame, limits: Limits, run_id: str
) -> None:
    """Check all standard rules and raise ``QualityGateError`` if a failure rate exceeds its limit.

    Failing rows and per-rule outcomes are stored first, whether or not the run is blocked. The
    outcome is ``pass`` if no rows fail, ``block`` if the limit is exceeded, and ``warn`` otherwise.
    """
    rules = transaction_rules(F.col("amount"))
    if unknown_rules := sorted(set(limits) - set(rules)):
        raise ValueError(
            f"no such rule: {', '.join(unknown_rules)}; there are {', '.join(rules)}"
        )
    bronze = normalize_timestamp(bronze)
    check_columns(bronze.schema, SILVER)
    transactions = bronze.select(*TRANSACTION_FIELD_NAMES)
    run_metadata = {"run_id": F.lit(run_id)}

    rule_limits = (
        F.when(F.col("rule_name") == name, limit) for name, limit in limits.items()
    )
    exceeds_limit = F.try_divide("failed_rows", "checked_rows") > F.coalesce(
        *rule_limits, F.lit(1.0)
    )
    outcome = (
        F.when(F.col("passed"), "pass").when(exceeds_limit, "block").otherwise("warn")
    )
    with workspace(warehouse.spark):
        failing_rows = materialize(
            find_failing_rows(flag_duplicate_ids(transactions), rules)
        )
        rule_report = build_rule_report(transactions, failing_rows, list(rules))
        results = materialize(rule_report.withColumn("outcome", outcome))
        warehouse.table(GATE_FAILURES).append(failing_rows.withColumns(run_metadata))
        warehouse.table(GATE_RESULTS).append(results.withColumns(run_metadata))
        blocking_rules = [
            row.rule_name
            for row in results.filter(F.col("outcome") == "block").collect()
        ]
    if blocking_rules:
        raise QualityGateError(run_id, sorted(blocking_rules))


def gated_refresh(
    warehouse: Warehouse, bronze: DataFrame, limits: Limits, run_id: str | None = None
) -> None:
    """Rebuild Silver and Gold if ``bronze`` passes the gate; otherwise leave them unchanged."""
    check_quality_gate(warehouse, bronze, limits, run_id or uuid4().hex)
    refresh(warehouse, bronze)
