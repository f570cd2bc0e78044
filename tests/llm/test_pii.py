"""Tests for PII pseudonymization. All personal data and secrets are synthetic."""

from __future__ import annotations

import ipaddress
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from assayhouse.llm import queries
from assayhouse.llm.pii import pseudonymize, restore
from assayhouse.sources.scratch import materialize
from tests.compare import assert_rows_equal, records_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    read_stored_rows,
)

SECRET = "a made-up secret"
PII_CASES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "078-05-1120": "ssn",
    "+1 (212) 555-0147": "phone",
    "212-555-0147": "phone",
    "+44 20 7946 0958": "phone",
    "(212) 555 0147": "phone",
    "192.0.2.17": "ip",
    "2001:db8:85a3:0:0:8A2E:370:7334": "ipv6",
    "2001:db8::8a2e:7334": "ipv6",
    "fe80::1ff:fe23": "ipv6",
    "00:00:5e:00:53:AF": "mac",
    "2024-02-29T10:15:00Z": "date",
    "2024-02-29": "date",
    "02/29/2024": "date",
    "29.02.2024": "date",
    "Zoë.doe_7@mail.example.org": "email",
    "AKIA" + "MADEUP0123456789": "access_key",
    "password=hunter2hunter2": "credential",
}
NON_PII_TEXTS = [
    *EDGE_CASE_TEXTS,
    "card 4111111111111112, id 00000000000000000 and 41111111111111110000000",
    "2023-02-29, 1850-01-01, 666-12-3456, 300.1.1.1, version 1.2.3.4.5 or 2.0.",
    "GB00 WEST 1234 5698 7654 32, @handle, the password: unknowable",
    "std::vector, face::add, 2024:12:31, 10:15:00, 2024-02-29Tuesday, 100 200 3000",
    "a longer digest 01:23:45:67:89:ab:cd:ef",
    "1" * 100_000 + " a.b" * 20_000 + " " + "x." * 20_000,
]


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "aA"[c.isupper()] if c.isalpha() else c for c in text
    )


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    long_text = f"{generate_text(1, 50_000)} {', '.join(PII_CASES)}"
    return [
        *(f"see {value}." for value in PII_CASES),
        long_text,
        " ".join(sorted(PII_CASES)),
        *NON_PII_TEXTS,
    ]


@pytest.fixture(scope="module")
def rewritten(spark, texts):
    return materialize(
        pseudonymize(create_corpus_df(spark, enumerate(texts)), SECRET, report="kinds")
    )


@pytest.fixture(scope="module")
def results(rewritten) -> list[dict]:
    return records_of(rewritten.orderBy("doc_id"))


@pytest.fixture(scope="module")
def pseudonyms(results) -> dict[str, str]:
    return {
        value: row["text"][len("see ") : -1] for value, row in zip(PII_CASES, results)
    }


def test_replaces_each_pii_type_and_preserves_format(results, pseudonyms):
    assert [row["kinds"] for row in results[: len(PII_CASES)]] == [
        [k] for k in PII_CASES.values()
    ]
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and shape(pseudonym) == shape(value)


def test_pseudonyms_pass_type_specific_validation(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        if PII_CASES[value] == "card":
            assert passes_luhn(pseudonym) and pseudonym[0] == value[0]
        if PII_CASES[value] == "iban":
            rotated = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1
        if PII_CASES[value] == "ipv6":
            assert ipaddress.IPv6Address(pseudonym) and pseudonym[:5] == value[:5]
        if PII_CASES[value] == "mac":
            assert len(bytes.fromhex(pseudonym.replace(":", ""))) == 6
    assert all(int(octet) < 256 for octet in pseudonyms["192.0.2.17"].split("."))


def test_pseudonyms_are_consistent_across_documents_and_formats(results, pseudonyms):
    assert (
        results[len(PII_CASES)]["text"]
        == f"{generate_text(1, 50_000)} {', '.join(pseudonyms.values())}"
    )
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert pseudonyms["+1 (212) 555-0147"][-8:] == pseudonyms["212-555-0147"][-8:]
    pseudonymized_date = date.fromisoformat(pseudonyms["2024-02-29"])
    assert pseudonyms["02/29/2024"] == f"{pseudonymized_date:%m/%d/%Y}"
    assert pseudonyms["2024-02-29T10:15:00Z"] == f"{pseudonymized_date}T10:15:00Z"
    assert pseudonyms["29.02.2024"] == f"{pseudonymized_date:%d.%m.%Y}"


def test_replaces_adjacent_pii_values(results, pseudonyms):
    expected = " ".join(pseudonyms[value] for value in sorted(PII_CASES))
    assert results[len(PII_CASES) + 1]["text"] == expected


def test_non_pii_text_is_unchanged(results):
    non_pii_rows = results[-len(NON_PII_TEXTS) :]
    assert [(row["text"], row["kinds"]) for row in non_pii_rows] == [
        (text, []) for text in NON_PII_TEXTS
    ]


def test_restore_requires_matching_secret(rewritten, texts):
    assert_rows_equal(
        restore(rewritten, SECRET).select("doc_id", "text"), list(enumerate(texts))
    )
    assert restore(rewritten.filter("doc_id = 0"), "another").first().text != texts[0]


def test_pseudonymization_is_bijective_within_format(spark):
    address = F.array_join(F.split(F.format_string("%04d", "id"), ""), ".")
    addresses_df = spark.range(10_000).select(
        address.alias("text"), address.alias("before")
    )
    pairs = pseudonymize(addresses_df, SECRET).collect()
    assert {row.text for row in pairs} == {row.before for row in pairs}
    assert sum(row.text == row.before for row in pairs) < 10


def test_day_first_and_month_first_date_pseudonyms_do_not_collide(spark):
    date_col = F.date_add(F.lit(date(2024, 1, 1)), F.col("id").cast("int"))
    formatted_dates = F.array(
        *(F.date_format(date_col, fmt) for fmt in ("dd/MM/yyyy", "MM/dd/yyyy"))
    )
    dates_df = (
        spark.range(366).select(F.explode(formatted_dates).alias("text")).distinct()
    )
    pairs_df = materialize(
        pseudonymize(dates_df.withColumn("before", F.col("text")), SECRET)
    )
    assert pairs_df.select("text").distinct().count() == 2 * 366 - 12 * 12
    assert pairs_df.filter("text = before").count() < 3
    assert restore(pairs_df, SECRET).filter("text != before").isEmpty()


def test_rejects_empty_secret(spark):
    with pytest.raises(ValueError, match="secret"):
        pseudonymize(create_corpus_df(spark, []), "")


def test_query_replaces_valid_pii_and_preserves_other_texts(spark, medium_dir):
    original_texts = dict(read_stored_rows(medium_dir, "documents", "doc_id", "text"))
    pii_pattern = (
        r"\w[\w.]*@[\w.]+|\b\d{16}\b|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    rows = records_of(queries.pseudonymized_texts(spark, medium_dir))
    assert len(rows) == len(original_texts) and any(row["n_replaced"] for row in rows)
    for row in rows:
        text = original_texts[row["doc_id"]]
        assert (row["text"] == text) == (row["n_replaced"] == 0)
        for value in re.findall(pii_pattern, text):
            assert (value in row["text"]) == (
                value.isdigit() and not passes_luhn(value)
            )
