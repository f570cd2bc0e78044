"""Small synthetic input tables in which nearly every row is an edge case.

Values are drawn from short lists to produce key collisions, ties and exact boundary values. The
data is skewed: one id, one account, one set of transaction values and one load each account for a
large share of their table. Malformed messages and amounts are intentional.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache
from random import Random

from assayhouse.schemas import KNOWN_TYPES, TableSpec
from assayhouse.sources import inputs
from tests.rows import parse_timestamp, payload

RARE_ACCOUNTS = [
    "ACC-2003",
    "acc-1003",
    " ACC-1003",
    "",
    "A",
    "AB",
    "ABC",
    "口座😀12",
    "～12",
]
ACCOUNTS = ["ACC-1003"] * 6 + RARE_ACCOUNTS
TYPES = [*KNOWN_TYPES, *KNOWN_TYPES, "payment", "TRANSFER ", "", "振込"]
PLAUSIBLE_AMOUNTS = [
    10.0,
    10.0,
    10.005,
    1.005,
    49.99,
    50.0,
    250.0,
    4999.990234375,
    5000.0,
]
VALID_AMOUNTS = [*PLAUSIBLE_AMOUNTS, 1e-9, 1e15, 1e300]
INVALID_AMOUNTS = [0.0, -0.0, -25.0, math.nan, math.inf, -math.inf]
BASE_TIMESTAMPS = [
    "2024-02-19 00:00",
    "2024-03-10 02:30",
    "2024-03-10 05:30",
    "2024-03-12 00:00",
    "2024-03-14 00:00",
    "2024-03-16 00:00",
    "2024-03-18 00:00",
    "2024-04-01 00:00",
]
EXTREME_TIMESTAMPS = [
    "0001-01-09 00:00",
    "1582-10-10 12:00",
    "1970-01-01 00:00",
    "9999-12-29 23:00",
]
MINUTE_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 1, 10, 15, 30, 60, 120, 24 * 60)
]
MICROSECOND_OFFSETS = [timedelta(microseconds=micros) for micros in (-1, 0, 0, 1)]

UNPARSEABLE_AMOUNTS = ["1e3", "1,250.00", ".5", "5.", "NaN", "", "5\n", "５", "9" * 400]
AMOUNT_TEXTS = ["+5", " 7.50 ", "-0", "007.5", *UNPARSEABLE_AMOUNTS]
TIME_TEXTS = [
    "2024-03-18 02:00:00+02:00",
    " 2024-03-17T23:59:59.999999999Z ",
    "2024-03-18T00:00:00-18:00",
    "2024-03-18T00:00:00+18:01",
    "2024-03-18T00:00:00+01:60",
    "2024/03/18T00:00:00",
    "2024/02/30 00:00:00",
    "2023-02-29T00:00:00",
    "0000-01-01T00:00:00",
    "2024-03-18T24:00:00",
    "2024-03-18T23:59:60",
    "2024-03-18t00:00:00z",
    "2024-03-18T00:00:00.",
    "2024-03-18T00:00:00\n",
    "2024",
    "10:00:00",
    "",
]
LONG_TEXT = "é" * 3000 + "ACC-9"
RAW_TEXTS = [
    None,
    None,
    "",
    "ACC-1 acc-22-3 xAcC-004x ACC- ACC-٣ ACC\\u002d5",
    LONG_TEXT,
]


@cache
def awkward_tables() -> list[tuple[TableSpec, list[tuple]]]:
    rng = _RandomDataGenerator(7)
    bronze_rows = _generate_bronze_rows(rng)
    return [
        (inputs.BRONZE_TRANSACTIONS, rng.with_repeats(bronze_rows)),
        (
            inputs.TOPIC_MESSAGES,
            rng.with_repeats(_generate_message_rows(rng, bronze_rows)),
        ),
        (inputs.UPLOAD_ROWS, _generate_upload_rows(rng)),
        (inputs.LOAD_EVENTS, rng.with_repeats(_generate_load_events(rng))),
        (inputs.LEDGER_CHANGES, rng.with_repeats(_generate_ledger(rng, bronze_rows))),
        (inputs.FRAUD_REVIEWS, _generate_reviews(rng)),
        (inputs.BACKFILL_REQUESTS, _generate_requests()),
        (inputs.ACCESS_GRANTS, _generate_grants(rng)),
    ]


def get_edge_case_rows(spec: TableSpec) -> list[tuple]:
    return next(
        list(rows) for table_spec, rows in awkward_tables() if table_spec is spec
    )


class _RandomDataGenerator(Random):
    def transaction_id(self) -> str:
        edge_case_id = self.choice(["", "T1", "😀", "～"])
        return self.choice(["hot", edge_case_id] + [f"t{self.randrange(250)}"] * 4)

    def moment(self, base_timestamps: list[str] = BASE_TIMESTAMPS) -> datetime:
        return (
            parse_timestamp(self.choice(base_timestamps))
            + self.choice(MINUTE_OFFSETS)
            + self.choice(MICROSECOND_OFFSETS)
        )

    def event_time(self) -> datetime:
        return (
            parse_timestamp(self.choice(EXTREME_TIMESTAMPS))
            if self.random() < 0.03
            else self.moment()
        )

    def or_null(self, value: object) -> object:
        return None if self.random() < 0.05 else value

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 6)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def _generate_bronze_rows(rng: _RandomDataGenerator) -> list[tuple]:
    def build_row(
        transaction_id: str,
        account: str,
        amount: float,
        txn_type: str,
        event_time: datetime,
    ) -> tuple:
        arrival_time = (
            event_time + rng.choice(MINUTE_OFFSETS) + rng.choice(MICROSECOND_OFFSETS)
        )
        landed_at = (
            arrival_time
            if event_time.year == 2024 and rng.random() < 0.7
            else rng.moment()
        )
        return (
            transaction_id,
            account,
            amount,
            txn_type,
            event_time,
            rng.choice(RAW_TEXTS),
            landed_at,
        )

    random_rows = [
        build_row(
            rng.transaction_id(),
            rng.choice(ACCOUNTS),
            rng.choice(VALID_AMOUNTS * 3 + INVALID_AMOUNTS),
            rng.choice(TYPES),
            rng.event_time(),
        )
        for _ in range(600)
    ]
    fixed_time = parse_timestamp("2024-03-14 00:00")
    skewed_rows = [
        build_row(
            f"r{i}", "ACC-1003", 10.0, "PAYMENT", fixed_time if i % 4 else rng.moment()
        )
        for i in range(300)
    ]
    # Transitive duplicates: each id shares one row's content with the next. The ids are shuffled.
    chain_ids = rng.sample(range(40), 40)
    chained_rows = [
        build_row(
            f"c{chain_id}",
            "ACC-7",
            77.0,
            "TRANSFER",
            fixed_time + timedelta(seconds=position + offset),
        )
        for position, chain_id in enumerate(chain_ids)
        for offset in (0, 1)
    ]
    return random_rows + skewed_rows + chained_rows


def _generate_message_rows(
    rng: _RandomDataGenerator, bronze_rows: list[tuple]
) -> list[tuple]:
    rows = []
    for message_id, row in enumerate(bronze_rows[:700]):
        transaction_id, account, amount, txn_type, event_time, _, sent_at = row
        fields = {
            "transaction_id": transaction_id,
            "account_id": account,
            "amount": amount,
            "transaction_type": txn_type,
            "timestamp": event_time.isoformat(),
        }
        valid = payload(**fields)
        overrides = [
            {
                rng.choice(list(fields)): rng.choice(
                    [..., None, 5, True, [], {"amount": 1}]
                )
            },
            {"amount": rng.choice(AMOUNT_TEXTS)},
            {"timestamp": rng.choice(TIME_TEXTS)},
            {
                "timestamp": rng.choice(TIME_TEXTS),
                "amount": rng.choice(["12.50", 7, 10**30]),
            },
            {"transaction_id": f"unlanded{message_id}"},
            {"Amount": "x", "a.b": None, "": [1, {"amount": 2}], 'NaN,}"': 1.5},
        ]
        malformed = [
            None,
            "",
            "null",
            "{}",
            f"[{valid}]",
            valid[:-1],
            valid + valid,
            valid + "] x",
        ]
        malformed += [
            valid[:-1] + suffix
            for suffix in (",}", ',"amount":1}', ',"x":[{"y":1,"y":1}]}')
        ]
        choices = [
            valid,
            valid,
            f"\n {valid}\t",
            payload(**{**fields, **rng.choice(overrides)}),
        ] * 3
        rows.append(
            (message_id, sent_at, rng.choice([*choices, rng.choice(malformed)]))
        )
    return rows


def _generate_upload_rows(rng: _RandomDataGenerator) -> list[tuple]:
    rows = []
    for row_id in range(500):
        load_id = rng.choice([1, rng.randrange(30), rng.randrange(30)])
        fields = [
            rng.transaction_id(),
            rng.choice(ACCOUNTS),
            rng.choice(["10", "49.99", "-3.00"]),
            rng.choice(TYPES),
            rng.event_time().isoformat(rng.choice("T ")),
        ]
        if load_id < 15:
            fields[2] = rng.choice([fields[2], rng.choice(AMOUNT_TEXTS)])
            fields[4] = rng.choice([fields[4], rng.choice(TIME_TEXTS)])
            fields = [rng.or_null(field) for field in fields]
        rows.append((row_id, load_id, rng.moment(), *fields))
    return rows


def _generate_load_events(rng: _RandomDataGenerator) -> list[tuple]:
    return [
        (
            event_id,
            event_id // 2 if event_id < 4 else rng.randrange(35),
            (
                "bronze"
                if event_id < 4
                else rng.choice(["bronze"] * 4 + ["Bronze", "silver"])
            ),
            (
                "DONE"
                if event_id < 4
                else rng.choice(["DONE"] * 3 + ["done", "STARTED", "FAILED"])
            ),
            parse_timestamp("10:00") + rng.choice(MICROSECOND_OFFSETS),
            rng.choice([None, 0, 10, 11, 12]),
        )
        for event_id in range(80)
    ]


def _generate_ledger(
    rng: _RandomDataGenerator, bronze_rows: list[tuple]
) -> list[tuple]:
    amounts = [
        "10.00",
        "10.00",
        "10.01",
        "1.01",
        "4999.99",
        "0.00",
        "-5.00",
        "9999999999999999.99",
    ]
    rows = []
    for change_id, (
        transaction_id,
        account,
        _,
        txn_type,
        event_time,
        _,
        sent_at,
    ) in enumerate(bronze_rows[200:700]):
        values = (account, Decimal(rng.choice(amounts)), txn_type, event_time)
        operation = rng.choice("IIIIUUDd")
        offset = timedelta(minutes=rng.choice([-10, 0, 10])) + rng.choice(
            MICROSECOND_OFFSETS
        )
        is_tombstone = operation == "D" and rng.random() < 0.8
        values = [None if is_tombstone else rng.or_null(value) for value in values]
        rows.append((change_id, operation, sent_at + offset, transaction_id, *values))
    return rows


def _generate_reviews(rng: _RandomDataGenerator) -> list[tuple]:
    return [
        (
            review_id,
            rng.transaction_id(),
            rng.moment(),
            rng.choice([True, False, False, None]),
        )
        for review_id in range(200)
    ]


def _generate_requests() -> list[tuple]:
    date_ranges = [
        (date(2024, 3, 12), date(2024, 3, 15)),
        (date(2024, 3, 14), date(2024, 3, 16)),
        (date(2024, 3, 18), date(2024, 3, 18)),
        (date(2024, 4, 2), date(2024, 3, 1)),
        (None, date(2024, 4, 2)),
        (date(2024, 3, 1), None),
        (date.min, date(1970, 1, 2)),
        (date(2024, 4, 2), date.max),
    ]
    return [
        (request_id, start, end, None)
        for request_id, (start, end) in enumerate(date_ranges)
    ]


def _generate_grants(rng: _RandomDataGenerator) -> list[tuple]:
    return [
        (
            grant_id,
            f"group{rng.randrange(8)}",
            rng.choice(["Sensitive", "Sensitive", "sensitive", None]),
            rng.choice(["GRANT", "GRANT", "REVOKE", "grant"]),
            parse_timestamp("10:00") + rng.choice(MICROSECOND_OFFSETS),
        )
        for grant_id in range(30)
    ]
