from __future__ import annotations

from assayhouse.crosscheck import crosscheck_sql
from assayhouse.governance.masking import column_tags, publish_masked_view, tag_column
from assayhouse.governance.pseudonyms import PSEUDONYMOUS_SILVER, pseudonymize_accounts
from assayhouse.governance.redaction import redact
from assayhouse.plans.refresh import refresh_silver
from assayhouse.schemas import SILVER
from assayhouse.sources.inputs import read_bronze
from tests.compare import assert_tables_equal, collect_sorted_rows, run_sql
from tests.rows import parse_timestamp, create_bronze_df, make_bronze_row
from tests.stops import get_table_dir

# Dummy secrets for testing only.
SECRET = "first made-up secret"
OTHER_SECRET = "second made-up secret"


def test_view_masks_sensitive_columns_and_leaves_silver_unmasked(spark, warehouse):
    refresh_silver(
        warehouse,
        create_bronze_df(
            spark, make_bronze_row("t123", 5.0, "10:00", account="ACC-1234")
        ),
    )
    silver = warehouse.table(SILVER)

    assert collect_sorted_rows(publish_masked_view(warehouse))[0][:2] == (
        "t123",
        "XXXXXX34",
    )
    assert column_tags(silver) == {"account_id": "Sensitive"}

    tag_column(silver, "transaction_id", "Sensitive")
    tag_column(silver, "transaction_type", "Internal")
    masked_rows = collect_sorted_rows(publish_masked_view(warehouse))
    assert masked_rows == [
        ("XX23", "XXXXXX34", 5.0, "PAYMENT", parse_timestamp("10:00"))
    ]
    assert collect_sorted_rows(silver.read())[0][:2] == ("t123", "ACC-1234")


def test_tokens_map_one_to_one_to_accounts(spark, warehouse, awkward_dir):
    export = pseudonymize_accounts(
        spark, awkward_dir, SECRET, warehouse.namespace
    ).toArrow()
    silver = run_sql(crosscheck_sql("silver"), awkward_dir)
    assert_tables_equal(export.drop("account_token"), silver.drop("account_id"))

    pairs = {
        (raw[1], tokenized[1])
        for raw, tokenized in zip(
            collect_sorted_rows(silver), collect_sorted_rows(export)
        )
    }
    accounts, tokens = map(set, zip(*pairs))
    assert len(accounts) == len(tokens) == len(pairs)
    assert set(map(len, tokens)) == {64}

    stored_df = spark.read.parquet(
        str(get_table_dir(warehouse.table(PSEUDONYMOUS_SILVER)))
    )
    assert stored_df.columns == PSEUDONYMOUS_SILVER.names

    assert_tables_equal(pseudonymize_accounts(spark, awkward_dir, SECRET), export)
    other_secret_rows = collect_sorted_rows(
        pseudonymize_accounts(spark, awkward_dir, OTHER_SECRET)
    )
    assert tokens.isdisjoint(row[1] for row in other_secret_rows)


def test_redaction_is_idempotent(spark, awkward_dir):
    first_pass_df = redact(read_bronze(spark, awkward_dir))
    second_pass_df = redact(first_pass_df.withColumnRenamed("redacted_data", "data"))
    assert not first_pass_df.filter("redactions > 0").isEmpty()
    assert second_pass_df.filter("redactions > 0").isEmpty()
    assert_tables_equal(
        second_pass_df.drop("redactions"), first_pass_df.drop("redactions")
    )
