"""Registry of the named reports that can be run on a namespace, with their input tables."""

from __future__ import annotations

from inspect import signature

from pyspark.sql import DataFrame

from assayhouse.analytics import (
    accounts,
    calendar_views,
    duplicates,
    sampling,
    sketches,
)
from assayhouse.governance import masking, redaction
from assayhouse.learning import anomalies, forecast, limits, segments
from assayhouse.operators import gold, ledger
from assayhouse.quality import arrivals, cleaning_audit, drift, reconciliation
from assayhouse.schemas import BRONZE, GOLD_HOURLY, LAYERS, SILVER, TableSpec
from assayhouse.sources.inputs import (
    ACCESS_GRANTS,
    LEDGER_CHANGES,
    LOAD_EVENTS,
    TOPIC_MESSAGES,
    UPLOAD_ROWS,
    read_input,
)
from assayhouse.sources.warehouse import Warehouse

REPORTS = {
    "latest-gold": (gold.latest_rows, [GOLD_HOURLY]),
    "calendar-rollup": (calendar_views.calendar_rollup, [GOLD_HOURLY]),
    "hourly-trend": (calendar_views.hourly_trend, [GOLD_HOURLY]),
    "volume-forecast": (forecast.forecast_week, [GOLD_HOURLY]),
    "account-days": (accounts.daily_totals, [SILVER]),
    "account-statements": (accounts.statements, [SILVER]),
    "account-velocity": (accounts.velocity, [SILVER]),
    "account-segments": (segments.segment_accounts, [SILVER]),
    "top-accounts": (accounts.top_accounts, [SILVER]),
    "reader-groups": (masking.totals_as_seen_by_groups, [SILVER, ACCESS_GRANTS]),
    "repeat-charges": (duplicates.repeat_charges, [SILVER]),
    "audit-sample": (sampling.sample_by_type, [SILVER]),
    "amount-quantiles": (sketches.amount_quantiles, [SILVER]),
    "amount-limits": (limits.clip_amounts, [SILVER]),
    "amount-drift": (drift.amount_drift, [SILVER]),
    "volume-drops": (arrivals.volume_drops, [BRONZE]),
    "ingest-lag": (arrivals.daily_lags, [BRONZE]),
    "ingest-gaps": (arrivals.landing_gaps, [BRONZE]),
    "unusual-hours": (anomalies.unusual_hours, [BRONZE]),
    "hot-keys": (sketches.hot_keys, [BRONZE]),
    "row-fates": (cleaning_audit.row_fates, [BRONZE]),
    "conflicts": (cleaning_audit.conflicts, [BRONZE]),
    "restatements": (cleaning_audit.restatements, [BRONZE]),
    "id-clusters": (duplicates.id_clusters, [BRONZE]),
    "redacted-payloads": (redaction.redact, [BRONZE]),
    "null-spikes": (drift.null_spikes, [UPLOAD_ROWS]),
    "message-fields": (drift.fields_in_use, [TOPIC_MESSAGES]),
    "unlanded-messages": (reconciliation.unlanded_messages, [TOPIC_MESSAGES, BRONZE]),
    "ledger-versions": (ledger.versions, [LEDGER_CHANGES]),
    "ledger-differences": (reconciliation.ledger_differences, [LEDGER_CHANGES, SILVER]),
    "load-totals": (reconciliation.control_totals, [LOAD_EVENTS, UPLOAD_ROWS]),
}


class ReportUsageError(ValueError):
    """A report was requested without a required input or parameter."""


def run_report(
    warehouse: Warehouse, name: str, data_dir: str | None = None, **parameters: object
) -> DataFrame:
    """Run a report on the stored layers and any raw inputs it requires from ``data_dir``."""
    report_fn, input_specs = REPORTS[name]
    try:
        signature(report_fn).bind(*input_specs, **parameters)
    except TypeError as exc:
        raise ReportUsageError(f"{name}: {exc}") from None

    def read_table(spec: TableSpec) -> DataFrame:
        if spec in LAYERS:
            return warehouse.existing(spec).read()
        if not data_dir:
            raise ReportUsageError(
                f"{name} reads {spec.name}, so it needs a data folder"
            )
        return read_input(warehouse.spark, data_dir, spec)

    return report_fn(*map(read_table, input_specs), **parameters)
