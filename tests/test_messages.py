from __future__ import annotations

import json
import math
import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from assayhouse.crosscheck import crosscheck_sql
from assayhouse.operators.messages import (
    filter_accepted,
    encode_messages,
    parse_messages,
)
from assayhouse.plans.publish import (
    PUBLISH_SKIPS,
    get_default_feed_path,
    publish,
    publish_transaction_feed,
)
from assayhouse.plans.quarantine import (
    MESSAGE_QUARANTINE,
    replay_quarantine,
    validate_and_quarantine,
)
from assayhouse.plans.redelivery import append_missing_to_bronze
from assayhouse.schemas import BRONZE, KNOWN_TYPES, TRANSACTION_FIELD_NAMES
from assayhouse.sources.feeds import read_feed
from assayhouse.sources.inputs import LEDGER_CHANGES, TOPIC_MESSAGES
from assayhouse.sources.synthetic import generate_transactions
from tests.awkward import get_edge_case_rows
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    records_of,
    collect_sorted_rows,
    run_sql,
)
from tests.rows import (
    parse_timestamp,
    create_bronze_df,
    create_df,
    make_bronze_row,
    payload,
)
from tests.stops import run_with_interruptions

VALID_PAYLOAD = payload()

# The invalid payloads are intentionally corrupted test data.
PAYLOADS_BY_OUTCOME = {
    "accepted": [
        VALID_PAYLOAD,
        f" \n{VALID_PAYLOAD}\r\n",
        payload(amount=7),
        payload(amount=-1.5e-7),
        payload(amount=10**40),
        payload(transaction_id="", transaction_type="REFUND"),
        payload(timestamp="2024-01-01 12:30:00+02:00"),
        payload(fee={"amount": "none"}, AMOUNT="ignored"),
        payload(memo="x" * 200_000),
        payload(account_id="\ud83d\ude00"),
        VALID_PAYLOAD.replace('"amount"', '"\\u0061mount"'),
    ],
    "malformed": [
        None,
        "",
        "null",
        '"text"',
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + VALID_PAYLOAD,
        VALID_PAYLOAD + " trailing",
        VALID_PAYLOAD + ",5",
        VALID_PAYLOAD + "]",
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD[:-1] + ",}",
        VALID_PAYLOAD[:-1] + ', "amount": 1}',
        VALID_PAYLOAD[:-1] + ', "fee": {"a": 1, "a": 1}}',
        payload(amount=math.nan),
        payload(amount=math.nan, memo="x" * 2000),
        payload(memo="x" * 2000)[:-1] + ', "fee": {"a": 1, "a": 1}}',
        payload(memo="x" * 2000) + "}",
        "[" * 100_000,
    ],
    "missing_field": [
        "{}",
        payload(account_id=...),
        payload(amount=None),
        payload(amount=..., AMOUNT=5),
        payload(amount="5", timestamp=None),
    ],
    "wrong_type": [
        payload(amount="1.5"),
        payload(amount="NaN"),
        payload(amount=True),
        payload(account_id=1000),
        payload(transaction_id={"id": "t1"}),
        payload(amount="5", timestamp="nope"),
        VALID_PAYLOAD.replace("19.99", "1e999"),
        payload(amount=10**1100),
        payload(account_id=[], **{"k" * 60_000: True}),
    ],
    "bad_timestamp": [
        payload(timestamp=text) for text in ("nope", "2024", "10:00:00", "")
    ],
}


def create_messages_df(spark, *payloads):
    return create_df(
        spark,
        TOPIC_MESSAGES,
        [(n, parse_timestamp("10:00"), text) for n, text in enumerate(payloads)],
    )


@pytest.mark.parametrize("verdict", PAYLOADS_BY_OUTCOME)
def test_parse_messages_classifies_payloads(spark, verdict):
    parsed_df = parse_messages(
        create_messages_df(spark, *PAYLOADS_BY_OUTCOME[verdict])
    ).select("payload", "verdict")
    assert dict(collect_sorted_rows(parsed_df)) == dict.fromkeys(
        PAYLOADS_BY_OUTCOME[verdict], verdict
    )


def test_decoding_preserves_cents_microseconds_and_text(spark):
    ts = "2024-01-01T10:00:00.1234569"
    message = payload(amount=131072.01, account_id=' "口座"\n', timestamp=ts)
    decoded_df = filter_accepted(
        parse_messages(create_messages_df(spark, message))
    ).select(*TRANSACTION_FIELD_NAMES)
    assert collect_sorted_rows(decoded_df) == [
        ("t1", ' "口座"\n', 131072.01, "PAYMENT", parse_timestamp("10:00:00.123456"))
    ]


def test_validation_quarantines_each_invalid_message_once_with_reason(spark, warehouse):
    messages_df = create_messages_df(spark, VALID_PAYLOAD, "cut of", None)
    for _ in range(2):
        report_df = validate_and_quarantine(warehouse, messages_df.union(messages_df))
    assert collect_sorted_rows(report_df) == [
        (0, "accepted", 2),
        (1, "malformed", 2),
        (2, "malformed", 2),
    ]
    quarantined_df = (
        warehouse.table(MESSAGE_QUARANTINE)
        .read()
        .select("message_id", "payload", "reason")
    )
    assert collect_sorted_rows(quarantined_df) == [
        (1, "cut of", "malformed"),
        (2, None, "malformed"),
    ]


def test_replay_ingests_repaired_messages_once_and_keeps_others_quarantined(
    spark, warehouse
):
    repairable = [payload(amount="-12.50"), payload(timestamp="2024/01/01 09:00:00")]
    unrepairable = [payload(amount=" 12.50"), payload(amount="1", account_id=...), "{"]
    validate_and_quarantine(
        warehouse, create_messages_df(spark, *repairable, *unrepairable, VALID_PAYLOAD)
    )

    assert run_with_interruptions(lambda: replay_quarantine(warehouse)) == 2
    assert replay_quarantine(warehouse).isEmpty()

    assert collect_sorted_rows(
        warehouse.table(BRONZE).read().select("message_id", "amount", "data")
    ) == [
        (0, -12.5, repairable[0]),
        (1, 19.99, repairable[1]),
    ]
    quarantined_df = warehouse.table(MESSAGE_QUARANTINE).read().select("payload")
    assert_rows_equal(quarantined_df, [(text,) for text in unrepairable])


def test_missing_message_is_appended_to_bronze_once(spark, warehouse):
    warehouse.table(BRONZE).append(
        create_bronze_df(spark, make_bronze_row("t1", 19.99, "10:00:00.123456"))
    )
    messages_df = create_messages_df(spark, VALID_PAYLOAD, payload(amount=5), "{")
    appended_df = append_missing_to_bronze(warehouse, messages_df.union(messages_df))
    assert collect_sorted_rows(appended_df.select("message_id", "data")) == [
        (1, payload(amount=5))
    ]
    assert append_missing_to_bronze(warehouse, messages_df).isEmpty()
    assert warehouse.table(BRONZE).read().count() == 2


def test_silver_round_trips_through_message_encoding(spark, awkward_dir):
    decoded_df = filter_accepted(
        parse_messages(encode_messages(spark, awkward_dir).select("payload"))
    )
    silver = run_sql(crosscheck_sql("silver"), awkward_dir)
    assert collect_sorted_rows(decoded_df.drop("payload")) == collect_sorted_rows(
        silver
    )


def test_feed_contains_each_complete_insert_unchanged(spark, awkward_dir):
    feed_df = publish_transaction_feed(spark, awkward_dir)
    inserts = {
        row
        for row in get_edge_case_rows(LEDGER_CHANGES)
        if row[1] == "I" and None not in row
    }

    published_counts = Counter()
    for row in records_of(feed_df):
        text = row.pop("payload")
        message = json.loads(text, parse_float=Decimal)
        assert "\n" not in text
        assert tuple(message) == TRANSACTION_FIELD_NAMES
        assert row == {**message, "amount": float(message["amount"])}
        published_counts[tuple(message.values())] += 1
    assert published_counts == Counter(
        (*row[3:7], row[7].isoformat()) for row in inserts
    )
    assert filter_accepted(parse_messages(feed_df.select("payload"))).count() == len(
        inserts
    )


def test_publish_appends_to_feed_and_logs_skipped_rows(spark, warehouse):
    feed_path = get_default_feed_path(warehouse)
    publish(
        warehouse,
        create_bronze_df(spark, make_bronze_row("t1", -1.0, "10:00")),
        feed_path,
    )
    second_batch = [
        make_bronze_row(*row, "10:00")
        for row in (("t2", 2.0), ("t3", None), ("t4", math.inf))
    ]
    publish(warehouse, create_bronze_df(spark, *second_batch), feed_path)

    published_df = filter_accepted(parse_messages(read_feed(spark, feed_path)))
    assert collect_sorted_rows(published_df.select("transaction_id")) == [
        ("t1",),
        ("t2",),
    ]
    skipped_df = (
        warehouse.table(PUBLISH_SKIPS).read().select("transaction_id", "reason")
    )
    assert collect_sorted_rows(skipped_df) == [
        ("t3", "missing_amount"),
        ("t4", "amount_not_finite"),
    ]


def test_generated_transactions_are_deterministic_and_in_range(spark):
    def generate(seed):
        return generate_transactions(spark, 2000, date(2024, 1, 1), seed=seed)

    ids, accounts, amounts, txn_types, timestamps = zip(
        *collect_sorted_rows(generate(1))
    )
    assert len(set(ids)) == 2000
    assert all(re.fullmatch(r"\w{8}-\w{4}-4\w{3}-8\w{3}-\w{12}", id_) for id_ in ids)
    assert all(re.fullmatch(r"ACC-[1-9]\d{3}", account) for account in accounts)
    assert all(
        10 <= amount <= 5000 and amount == float(f"{amount:.2f}") for amount in amounts
    )
    assert set(txn_types) == set(KNOWN_TYPES) and min(Counter(txn_types).values()) > 400
    assert (min(timestamps), max(timestamps)) == (
        parse_timestamp("00:00"),
        parse_timestamp("00:16:39.500000"),
    )
    assert_tables_equal(generate(1), generate(1))
    assert generate(2).join(generate(1), "transaction_id").isEmpty()


def test_decodes_valid_json_exceeding_spark_parser_limits(spark):
    payloads = [
        VALID_PAYLOAD.replace("19.99", "19.99" + "0" * 1100),
        VALID_PAYLOAD[:-1] + ', "deep": ' + '{"a": [' * 20_000 + "]}" * 20_000 + "}",
        payload(**{"k" * 60_000: None}),
        payload(memo="x" * 21_000_000),
        payload(transaction_id="\ud800"),
        payload(transaction_id="\ud801"),
    ]
    messages_df = create_df(
        spark,
        TOPIC_MESSAGES,
        [(0, parse_timestamp("10:00"), text) for text in payloads],
    )
    common_values = ("ACC-1000", 19.99, "PAYMENT", parse_timestamp("10:00:00.123456"))
    assert_rows_equal(
        filter_accepted(parse_messages(messages_df)).select(*TRANSACTION_FIELD_NAMES),
        [
            (transaction_id, *common_values)
            for transaction_id in [*["t1"] * 4, "\\ud800", "\\ud801"]
        ],
    )
