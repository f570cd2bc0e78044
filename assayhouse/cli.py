"""Command-line interface with one subcommand per job, each operating on a single namespace."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from assayhouse.functions.times import DAY
from assayhouse.governance.masking import publish_masked_view
from assayhouse.governance.pseudonyms import export_with_tokens
from assayhouse.learning import fraud
from assayhouse.operators.schema_checks import SchemaViolationError
from assayhouse.operators.silver import normalize_timestamp
from assayhouse.operators.uploads import parse_uploads
from assayhouse.plans import backfill, provision, publish, refresh, sql_models
from assayhouse.plans.compaction import compact
from assayhouse.plans.evolution import promote_field
from assayhouse.plans.file_loads import load_lines
from assayhouse.plans.merge import upsert_silver
from assayhouse.plans.quarantine import MESSAGE_QUARANTINE, replay_quarantine
from assayhouse.plans.redelivery import append_missing_to_bronze
from assayhouse.plans.workflow import run_workflow
from assayhouse.quality.expectations import check_sources
from assayhouse.quality.gate import QualityGateError, Limits, gated_refresh
from assayhouse.quality.verification import VerificationError, verify
from assayhouse.reports import REPORTS, ReportUsageError, run_report
from assayhouse.schemas import BRONZE, LAYERS, SILVER, TableSpec
from assayhouse.session import build_session
from assayhouse.sources import inputs
from assayhouse.sources.feeds import stream_feed
from assayhouse.sources.sinks import Sink
from assayhouse.sources.synthetic import generate_transactions
from assayhouse.sources.warehouse import DEFAULT_NAMESPACE, MissingTableError, Warehouse
from assayhouse.streaming import incremental, ledger, live_tables
from assayhouse.streaming.closed_hours import publish_closed_hours
from assayhouse.streaming.dedup_horizon import FORWARDED, forward_without_repeats
from assayhouse.streaming.ingest import ingest
from assayhouse.streaming.reject_rate import watch_reject_rate
from assayhouse.streaming.unpublished import watch_publishes
from assayhouse.streaming.watermark import report_batches, total_under_watermark

log = logging.getLogger(__name__)

APPEND_TABLES = {
    spec.name: spec for spec in (BRONZE, SILVER, MESSAGE_QUARANTINE, FORWARDED)
}

CHECK_ERRORS = (
    QualityGateError,
    MissingTableError,
    SchemaViolationError,
    VerificationError,
    sql_models.ModelValidationError,
)

OPTIONS = {
    "data-dir": {"help": "folder of the raw inputs"},
    "feed": {"help": "folder of JSON lines (default: the namespace's own feed)"},
    "source": {
        "help": "Bronze rows kept elsewhere: a catalog table, or a path with --format"
    },
    "format": {"help": "the Spark data source that reads --source, such as orc or csv"},
    "option": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "an option of that source",
    },
    "sink-format": {"help": "the Spark data source to write with, such as orc or jdbc"},
    "sink-option": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "an option of that sink",
    },
    "to": {
        "action": "append",
        "metavar": "TABLE=DESTINATION",
        "help": "once for each table",
    },
    "to-option": {
        "default": "path",
        "help": "the sink's option for a destination (default: path)",
    },
    "block": {
        "action": "append",
        "metavar": "RULE=SHARE",
        "help": "stop if more rows fail a rule",
    },
    "ledger-dir": {
        "help": "first publish the new inserts of the ledger in this folder"
    },
    "ledger-disorder": {
        "type": int,
        "help": "most days by which a change arrives out of order",
    },
    "field": {"help": "name of a top-level field of the messages"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "start": {"type": date.fromisoformat, "help": "first UTC day, YYYY-MM-DD"},
    "end": {"type": date.fromisoformat, "help": "first UTC day that is left out"},
    "count": {"type": int, "help": "number of transactions"},
    "seed": {"type": int, "default": 0},
    "models": {
        "type": Path,
        "default": sql_models.BUILT_IN_MODELS,
        "help": "folder of SQL models",
    },
    "model-path": {"help": "folder of the fraud model"},
    "secret-file": {"type": Path, "help": "local file that holds the secret"},
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "table": {"choices": sorted(APPEND_TABLES), "default": BRONZE.name},
    "statement": {"help": "SQL text, in which tables need no namespace"},
    "output": {
        "help": "new folder for the whole result as Parquet (default: show the first rows)"
    },
}


class UsageError(ValueError):
    """Raised when command-line options are malformed or incompatible."""


def _parse_key_value_pairs(options: Sequence[str] | None) -> dict[str, str]:
    if malformed := [option for option in options or () if "=" not in option]:
        raise UsageError(f"{malformed[0]} should have the form NAME=VALUE")
    return dict(option.split("=", 1) for option in options or ())


class CommandContext:
    """A command's parsed options, Spark session, warehouse and configured inputs."""

    def __init__(self, options: Namespace) -> None:
        self.options = options
        self.spark = build_session(f"assayhouse {options.command}")
        self.warehouse = Warehouse(self.spark, options.namespace, options.location)

    def read(self, spec: TableSpec) -> DataFrame:
        return inputs.read_input(self.spark, self.options.data_dir, spec)

    def stream(self, spec: TableSpec) -> DataFrame:
        return inputs.stream_input(self.spark, self.options.data_dir, spec)

    def bronze(self) -> DataFrame:
        """Read Bronze from ``--source`` or ``--data-dir``, falling back to the namespace."""
        if self.options.source:
            source_df = inputs.scan_external_bronze(
                self.spark,
                self.options.source,
                self.options.format,
                **_parse_key_value_pairs(self.options.option),
            )
            return normalize_timestamp(source_df)
        if self.options.data_dir:
            return inputs.scan_bronze(self.spark, self.options.data_dir)
        return self.warehouse.existing(BRONZE).read()

    def silver(self) -> DataFrame:
        return self.warehouse.existing(SILVER).read()

    def feed(self) -> str:
        return self.options.feed or publish.get_default_feed_path(self.warehouse)

    def deliveries(self) -> DataFrame:
        """Stream topic messages from ``--data-dir`` if set, otherwise stream the feed."""
        if self.options.data_dir:
            return self.stream(inputs.TOPIC_MESSAGES)
        return stream_feed(self.spark, self.feed())

    def limits(self) -> Limits | None:
        return {
            rule: float(threshold)
            for rule, threshold in _parse_key_value_pairs(self.options.block).items()
        } or None

    def generated(self) -> DataFrame:
        options = self.options
        return generate_transactions(
            self.spark, options.count, options.start, seed=options.seed
        )

    def emit(self, result_df: DataFrame) -> None:
        if self.options.output:
            result_df.write.parquet(self.options.output)
        else:
            result_df.show(truncate=False)


Handler = Callable[[CommandContext], None]
COMMANDS: dict[str, tuple[Handler, str, str]] = {}


def command(
    name: str, needs: str = "", takes: str = ""
) -> Callable[[Handler], Handler]:
    """Register a command with its required (``needs``) and optional (``takes``) ``OPTIONS``."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = (handler, needs, takes)
        return handler

    return register


@command("set-up")
def _set_up(run: CommandContext) -> None:
    """Create the namespace and its four tables."""
    provision.set_up_warehouse(run.warehouse)


@command("import-bronze", needs="source", takes="format option")
def _import_bronze(run: CommandContext) -> None:
    """Append rows from an external source to the namespace's Bronze table."""
    log.info("imported %d rows", provision.import_bronze(run.warehouse, run.bronze()))


@command("generate", needs="count start", takes="seed feed")
def _generate(run: CommandContext) -> None:
    """Publish synthetic transactions to a feed."""
    publish.publish(run.warehouse, run.generated(), run.feed())


@command("publish", needs="data-dir", takes="feed")
def _publish(run: CommandContext) -> None:
    """Publish ledger inserts that have not yet been sent to the feed."""
    inserts_df = publish.new_ledger_transactions(run.spark, run.options.data_dir)
    publish.publish_once(run.warehouse, inserts_df, "change_id", run.feed())


@command("run", takes="data-dir feed ledger-dir count seed block start end")
def _run(run: CommandContext) -> None:
    """Run the pipeline: publish (optional), ingest to Bronze, check rules (optional), refresh."""
    options, producer = run.options, None
    if (options.count or options.end) and not options.start:
        raise UsageError("--count and --end need --start")
    if sum(map(bool, (options.data_dir, options.ledger_dir, options.count))) > 1:
        raise UsageError("give only one of --data-dir, --ledger-dir and --count")
    publish_to_feed = partial(publish.publish_once, run.warehouse, feed=run.feed())
    if options.ledger_dir:
        inserts_df = publish.new_ledger_transactions(run.spark, options.ledger_dir)
        producer = partial(publish_to_feed, inserts_df, "change_id")
    elif options.count:
        producer = partial(publish_to_feed, run.generated(), "transaction_id")
    date_range = (options.start, options.end) if options.end else None
    result = run_workflow(
        run.warehouse, run.deliveries(), producer, run.limits(), date_range
    )
    print(result.run_id, result.status)


@command("refresh", takes="data-dir source format option block")
def _refresh(run: CommandContext) -> None:
    """Rebuild Silver and both Gold tables from all of Bronze."""
    if limits := run.limits():
        gated_refresh(run.warehouse, run.bronze(), limits)
    else:
        refresh.refresh(run.warehouse, run.bronze())
    refresh.show_gold(run.warehouse)


@command(
    "refresh-to",
    needs="sink-format to",
    takes="sink-option to-option data-dir source format option",
)
def _refresh_to(run: CommandContext) -> None:
    """Rebuild silver, gold_by_type and gold_hourly in an external sink."""
    options = run.options
    sink_options = _parse_key_value_pairs(options.sink_option)
    sink = Sink(
        options.sink_format,
        _parse_key_value_pairs(options.to),
        sink_options,
        options.to_option,
    )
    refresh.refresh_to_sink(sink, run.bronze())


@command("upsert", needs="source", takes="format option output")
def _upsert(run: CommandContext) -> None:
    """Upsert a batch of new Bronze rows into Silver and report the outcome for each id."""
    run.emit(upsert_silver(run.warehouse, run.bronze()))


@command("build-models", takes="models")
def _build_models(run: CommandContext) -> None:
    """Build, test and publish Gold from SQL models."""
    sql_models.build_models(run.warehouse, run.options.models)


@command("backfill", needs="start end", takes="data-dir source format option")
def _backfill(run: CommandContext) -> None:
    """Reprocess a date range."""
    backfill.backfill(run.warehouse, run.bronze(), run.options.start, run.options.end)


@command("backfill-queue", needs="data-dir")
def _backfill_queue(run: CommandContext) -> None:
    """Process pending backfill requests using the namespace's Bronze table."""
    bronze = run.warehouse.existing(BRONZE).read()
    backfill.process_backfill_requests(
        run.warehouse, bronze, run.read(inputs.BACKFILL_REQUESTS)
    )


@command("load-uploads", needs="data-dir")
def _load_uploads(run: CommandContext) -> None:
    """Append uploaded lines to Bronze, skipping those already loaded."""
    load_lines(run.warehouse, parse_uploads(run.read(inputs.UPLOAD_ROWS)))


@command("replay-rejects", takes="output")
def _replay_rejects(run: CommandContext) -> None:
    """Repair quarantined messages and ingest those that now pass validation."""
    run.emit(replay_quarantine(run.warehouse))


@command("land-missing", needs="data-dir", takes="output")
def _land_missing(run: CommandContext) -> None:
    """Ingest valid topic messages that are missing from Bronze."""
    run.emit(append_missing_to_bronze(run.warehouse, run.read(inputs.TOPIC_MESSAGES)))


@command("adopt-field", needs="field")
def _adopt_field(run: CommandContext) -> None:
    """Promote a new message field to a Bronze column and backfill existing rows."""
    promote_field(run.warehouse, run.options.field)


@command("compact", takes="table end")
def _compact(run: CommandContext) -> None:
    """Compact small files in a table's past date partitions."""
    compact(run.warehouse.existing(APPEND_TABLES[run.options.table]), run.options.end)


@command("verify", takes="output")
def _verify(run: CommandContext) -> None:
    """Reconcile both Gold tables with Silver and fail on a mismatch."""
    run.emit(verify(run.warehouse))


@command("check-rules", needs="data-dir", takes="output")
def _check_rules(run: CommandContext) -> None:
    """Check Bronze and the uploads against the quality rules."""
    run.emit(check_sources(run.warehouse, run.bronze(), run.read(inputs.UPLOAD_ROWS)))


@command("mask", takes="output")
def _mask(run: CommandContext) -> None:
    """Tag the sensitive columns and publish the masked view of Silver."""
    run.emit(publish_masked_view(run.warehouse))


@command("pseudonymize", needs="secret-file")
def _pseudonymize(run: CommandContext) -> None:
    """Export Silver with tokenized account ids."""
    export_with_tokens(
        run.warehouse, run.silver(), run.options.secret_file.read_text().strip()
    )


@command("train-fraud", needs="data-dir end model-path")
def _train_fraud(run: CommandContext) -> None:
    """Train and save the fraud model using data available before the end date."""
    features_df = fraud.transaction_features(run.silver())
    fraud.train(
        features_df,
        run.read(inputs.FRAUD_REVIEWS),
        run.options.end,
        run.options.model_path,
    )


@command("score-fraud", needs="start model-path", takes="output")
def _score_fraud(run: CommandContext) -> None:
    """Score transactions on or after the start date with a saved fraud model."""
    features_df = fraud.transaction_features(run.silver())
    run.emit(fraud.score(features_df, run.options.start, run.options.model_path))


@command("report", needs="name", takes="data-dir start end output")
def _report(run: CommandContext) -> None:
    """Run a report or a monitor on the stored tables."""
    date_bounds = {
        name: day for name in ("start", "end") if (day := getattr(run.options, name))
    }
    run.emit(
        run_report(run.warehouse, run.options.name, run.options.data_dir, **date_bounds)
    )


@command("sql", needs="statement", takes="output")
def _sql(run: CommandContext) -> None:
    """Query Bronze, Silver and Gold."""
    for spec in filter(run.warehouse.has, LAYERS):
        run.warehouse.table(spec).read().createOrReplaceTempView(spec.name)
    run.emit(run.spark.sql(run.options.statement))


@command("ingest", takes="data-dir feed every")
def _ingest(run: CommandContext) -> None:
    """Stream: validate messages and append them to Bronze."""
    ingest(run.warehouse, run.deliveries(), run.options.every)


@command("follow-bronze", takes="every")
def _follow_bronze(run: CommandContext) -> None:
    """Stream: incrementally refresh Silver and Gold from new Bronze rows."""
    bronze_stream = run.warehouse.table(BRONZE).stream()
    incremental.follow_bronze(run.warehouse, bronze_stream, run.options.every)


@command("follow-loads", needs="data-dir", takes="every")
def _follow_loads(run: CommandContext) -> None:
    """Stream: load and refresh on each file load completion event."""
    event_stream = run.stream(inputs.LOAD_EVENTS)
    incremental.process_load_events(
        run.warehouse, event_stream, run.options.data_dir, run.options.every
    )


@command("follow-ledger", needs="data-dir", takes="every")
def _follow_ledger(run: CommandContext) -> None:
    """Stream: maintain a replica of the ledger and its hourly totals."""
    change_stream = run.stream(inputs.LEDGER_CHANGES)
    ledger.keep_ledger_totals_current(run.warehouse, change_stream, run.options.every)


@command("live-gold", takes="data-dir feed every")
def _live_gold(run: CommandContext) -> None:
    """Stream: update Silver and Gold directly from the messages."""
    live_tables.run_gold_stream(run.warehouse, run.deliveries(), run.options.every)


@command("cut-over", takes="data-dir feed source format option every")
def _cut_over(run: CommandContext) -> None:
    """Stream: bootstrap Silver and Gold from Bronze once, then continue as live-gold."""
    live_tables.cut_over(run.warehouse, run.bronze, run.deliveries(), run.options.every)


@command("live-sliding", takes="data-dir feed every")
def _live_sliding(run: CommandContext) -> None:
    """Stream: update Silver and the one-hour sliding window totals directly from the messages."""
    live_tables.keep_sliding_totals_current(
        run.warehouse, run.deliveries(), run.options.every
    )


@command("close-hours", takes="data-dir feed every")
def _close_hours(run: CommandContext) -> None:
    """Stream: publish final totals once for each closed hourly window."""
    publish_closed_hours(run.warehouse, run.deliveries(), run.options.every)


@command("watermark-hours", takes="data-dir feed every output")
def _watermark_hours(run: CommandContext) -> None:
    """Stream: publish hourly totals with an event-time watermark and report dropped late rows."""
    total_under_watermark(run.warehouse, run.deliveries(), run.options.every)
    run.emit(report_batches(run.warehouse).orderBy("batch_start", ascending=False))


@command("forward", takes="data-dir feed every")
def _forward(run: CommandContext) -> None:
    """Stream: deduplicate transactions within a time window and forward them."""
    forward_without_repeats(run.warehouse, run.deliveries(), run.options.every)


@command("watch-rejects", takes="data-dir feed every")
def _watch_rejects(run: CommandContext) -> None:
    """Stream: count validation results per hour and flag high reject rates."""
    watch_reject_rate(run.warehouse, run.deliveries(), run.options.every)


@command("watch-publishes", needs="data-dir", takes="every ledger-disorder")
def _watch_publishes(run: CommandContext) -> None:
    """Stream: flag the ledger inserts that were not published in time."""
    change_stream = run.stream(inputs.LEDGER_CHANGES)
    max_lateness_days = run.options.ledger_disorder
    max_lateness_us = None if max_lateness_days is None else max_lateness_days * DAY
    watch_publishes(
        run.warehouse,
        change_stream,
        run.deliveries(),
        run.options.every,
        ledger_disorder=max_lateness_us,
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="assayhouse", description=__doc__)
    parser.add_argument(
        "--namespace", default=DEFAULT_NAMESPACE, help="default: %(default)s"
    )
    parser.add_argument(
        "--location", help="the namespace's folder (default: in Spark's warehouse)"
    )
    parser.set_defaults(source=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, required_args, optional_args) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in required_args.split():
            subparser.add_argument(f"--{option}", required=True, **OPTIONS[option])
        for option in optional_args.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if the data fails a check."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("assayhouse").setLevel(logging.INFO)
    handler, _, _ = COMMANDS[options.command]
    try:
        handler(CommandContext(options))
    except CHECK_ERRORS as error:
        log.error("%s", error)
        return 1
    except (ReportUsageError, UsageError) as usage_error:
        parser.error(str(usage_error))
    return 0
