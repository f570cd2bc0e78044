"""Test that every CLI command runs and works with the tables written by other commands."""

from __future__ import annotations

import shlex
from uuid import uuid4

import pytest

from assayhouse.cli import main
from assayhouse.plans.provision import import_bronze
from assayhouse.plans.refresh import refresh
from assayhouse.reports import REPORTS, run_report
from assayhouse.sources.inputs import read_bronze
from assayhouse.sources.warehouse import Warehouse
from tests.compare import assert_tables_equal
from tests.rows import parse_timestamp, create_bronze_df, make_bronze_row


@pytest.fixture
def run(spark, settings, tmp_path):
    """Run commands against one location, each in a new namespace to simulate catalog loss."""
    settings({"spark.sql.session.timeZone": "UTC"})

    def run_command(command: str) -> int:
        warehouse_args = [
            "--namespace",
            f"cli_{uuid4().hex}",
            "--location",
            str(tmp_path / "the bank"),
        ]
        return main([*warehouse_args, *shlex.split(command)])

    return run_command


@pytest.fixture
def stored_rows(spark, tmp_path):
    return lambda table: spark.read.parquet(str(tmp_path / "the bank" / table)).count()


def test_generated_transactions_produce_verified_gold_tables(run, capsys):
    assert run("verify") == 1
    for command in (
        "set-up",
        "run",
        "generate --count 50 --start 2024-01-01",
        "run",
        "run",
        "verify",
    ):
        assert run(command) == 0
    assert "SUCCEEDED" in capsys.readouterr().out

    for command in (
        "generate --count 30 --start 2024-01-02",
        "ingest",
        "follow-bronze",
        "verify",
    ):
        assert run(command) == 0
    capsys.readouterr()
    assert run("sql --statement 'SELECT count(*) AS count FROM silver'") == 0
    assert "|80   |" in capsys.readouterr().out


def test_end_to_end_with_quality_gate_and_external_sink(spark, run, tmp_path):
    assert run("run --count 20 --start 2024-01-01 --block id_unique=0") == 0
    assert run("generate --count 5 --start 2024-01-01") == 0
    assert run("adopt-field --field channel") == 0
    assert run("run --block id_unique=0") == 1

    tables = ("silver", "gold_by_type", "gold_hourly")
    target_args = " ".join(f"--to {table}={tmp_path}/{table}" for table in tables)
    assert run(f"refresh-to --sink-format orc {target_args}") == 0
    assert spark.read.orc(f"{tmp_path}/silver").count() == 20


@pytest.mark.parametrize(
    ("report", "lack"), [("hourly-trend", "start"), ("null-spikes", "folder")]
)
def test_report_error_names_missing_argument(run, capsys, report, lack):
    with pytest.raises(SystemExit):
        run(f"report --name {report}")
    assert lack in capsys.readouterr().err


@pytest.mark.parametrize("kind", ["table", "orc", "json", "csv"])
def test_refresh_reads_bronze_from_table_and_file_sources(spark, run, tmp_path, kind):
    bronze_df = create_bronze_df(
        spark, make_bronze_row("t1", 5.25, "10:00:00.250000")
    ).drop("landed_at")
    if kind == "table":
        bronze_df.createOrReplaceTempView("elsewhere")
        source = "elsewhere"
    else:
        bronze_df.write.save(f"{tmp_path}/rows", kind, header=True)
        source = f"{tmp_path}/rows --format {kind} --option header=true"
    assert run(f"refresh --source {source}") == 0
    silver_df = spark.read.parquet(str(tmp_path / "the bank" / "silver"))
    assert_tables_equal(silver_df.drop("event_date"), bronze_df.drop("data"))


def test_batch_commands(spark, run, stored_rows, awkward_dir, tmp_path):
    # Dummy secret for testing only.
    (tmp_path / "secret").write_text("made up\n")
    data_args = f"--data-dir {awkward_dir}"
    source_args = f"--source {awkward_dir}/bronze_transactions.parquet --format parquet"
    for command in (
        f"import-bronze {source_args}",
        f"load-uploads {data_args}",
        f"publish {data_args}",
        f"land-missing {data_args}",
        f"ingest {data_args}",
        "replay-rejects",
        "compact",
        "refresh",
        f"upsert {source_args}",
        "compact --table silver",
        "backfill --start 2024-03-12 --end 2024-03-14",
        f"backfill-queue {data_args}",
        "build-models",
        "verify",
        f"check-rules {data_args}",
        "mask",
        f"pseudonymize --secret-file {tmp_path}/secret",
        f"train-fraud {data_args} --end 2024-03-18 --model-path {tmp_path}/model",
        f"score-fraud --start 2024-03-18 --model-path {tmp_path}/model --output {tmp_path}/scores",
        "report --name volume-forecast --start 2024-03-25",
    ):
        assert run(command) == 0, command
    assert stored_rows("silver_pseudonymous") == stored_rows("silver")
    assert 0 < spark.read.parquet(f"{tmp_path}/scores").count() < stored_rows("silver")


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("follow-loads", "gold_hourly"),
        ("follow-ledger", "ledger_hourly"),
        ("live-gold", "gold_hourly"),
        ("live-sliding", "gold_sliding_hours"),
        ("close-hours", "gold_closed_hours"),
        ("watermark-hours", "gold_watermarked_hours"),
        ("forward", "forwarded_transactions"),
        ("watch-rejects", "reject_rates"),
        ("watch-publishes", "unpublished_commits"),
    ],
)
def test_stream_commands(run, stored_rows, awkward_dir, command, table):
    assert run(f"{command} --data-dir {awkward_dir}") == 0
    assert stored_rows(table) > 0


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir) -> Warehouse:
    warehouse = Warehouse.open(spark)
    import_bronze(warehouse, read_bronze(spark, awkward_dir))
    refresh(warehouse, read_bronze(spark, awkward_dir))
    return warehouse


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_on_stored_tables(loaded, awkward_dir, name):
    start = parse_timestamp("2024-03-18").date()
    end = parse_timestamp("2024-03-19").date()
    report_kwargs = {
        "hourly-trend": {"start": start, "end": end},
        "volume-forecast": {"start": start},
    }
    assert (
        run_report(loaded, name, awkward_dir, **report_kwargs.get(name, {}))
        .toArrow()
        .num_rows
        > 0
    )
