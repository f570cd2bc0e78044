"""Replacing personal data with pseudonyms of the same format, in built-in expressions alone.

A value that passes its validation is written as digits of mixed radix, and a keyed Feistel network
permutes those. So a pseudonym is as long as its value and as valid: a card number passes the Luhn
check, and a date exists. Equal values get equal pseudonyms in every document, without a lookup
table or a shuffle, and whoever holds the secret can restore them.

This is pseudonymisation, not certified encryption: lengths, separators and mail domains show, and
so does whether a date is after the 12th of its month.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.llm.expressions import let
from assayhouse.llm.tables import temp_column_name

_FEISTEL_ROUNDS = 10

# A character is replaced by one of its own alphabet, and stays if it is in none.
_ALPHABETS = [
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    *(
        "".join(filter(has_case, map(chr, range(first, last + 1))))
        for first, last in ((0xC0, 0x17F), (0x386, 0x3CE), (0x400, 0x45F))
        for has_case in (str.islower, str.isupper)
    ),
]
_HEX_ALPHABETS = [string.digits, "abcdef", "ABCDEF"]

# A date is a leap cycle and a day in it. From March 1900 to February 2096 all cycles are alike.
_FIRST_DAY = date(1900, 3, 1)
_LEAP_CYCLES = 49
_DAYS_PER_LEAP_CYCLE = 1461


@dataclass(frozen=True)
class PiiType:
    """One format of personal data.

    ``encode`` turns a match of ``pattern`` into an array of (value, radix) digits, or into null if
    it is not valid. ``decode`` takes the match and other values for those digits, and writes them
    in the match's format.
    """

    name: str
    pattern: str
    encode: Callable[[Column], Column]
    decode: Callable[[Column, Column], Column]


def _radix_digit(value: Column, radix: Column | int) -> Column:
    return F.struct(
        value.cast("int").alias("value"), F.lit(radix).cast("int").alias("radix")
    )


def _characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _extract_digits(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("[0-9]"), 0).cast("array<int>")


def _to_base10_digits(numerals: Column) -> Column:
    return F.transform(numerals, lambda numeral: _radix_digit(numeral, 10))


def _interleave(gaps: Column, fillings: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, fillings, lambda gap, new: F.concat_ws("", gap, new)), ""
    )


def _replace_trailing_digits(text: Column, numerals: Column) -> Column:
    """The text with its last numerals replaced by these."""
    kept = F.slice(
        _extract_digits(text), 1, F.size(_extract_digits(text)) - F.size(numerals)
    )
    return _interleave(
        F.split(text, "[0-9]"), F.concat(kept, numerals).cast("array<string>")
    )


def _luhn_remainder(numerals: Column) -> Column:
    doubled = F.transform(
        F.reverse(numerals), lambda numeral, at: numeral * (1 + at % 2)
    )
    total = F.aggregate(
        doubled, F.lit(0), lambda so_far, n: so_far + n % 10 + (n > 9).cast("int")
    )
    return total % 10


def _encode_card(text: Column) -> Column:
    """The first numeral names the network and stays; the last is worked out again."""
    numerals = _extract_digits(text)
    free = F.slice(numerals, 2, F.size(numerals) - 2)
    return F.when(
        (_luhn_remainder(numerals) == 0) & (numerals[0] > 1), _to_base10_digits(free)
    )


def _decode_card(text: Column, values: Column) -> Column:
    unchecked = F.concat(F.slice(_extract_digits(text), 1, 1), values, F.lit([0]))
    return _replace_trailing_digits(
        text, F.array_append(values, F.pmod(-_luhn_remainder(unchecked), 10))
    )


def _iban_remainder(text: Column) -> Column:
    rotated = F.replace(
        F.concat(F.substr(text, F.lit(5)), F.left(text, F.lit(4))), F.lit(" ")
    )
    values = F.transform(
        _characters(rotated), lambda sign: F.conv(sign, 36, 10).cast("int")
    )
    return F.aggregate(
        values,
        F.lit(0),
        lambda rest, n: (rest * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )


def _encode_iban(text: Column) -> Column:
    return F.when(
        _iban_remainder(text) == 1,
        _to_base10_digits(_extract_digits(F.substr(text, F.lit(5)))),
    )


def _decode_iban(text: Column, values: Column) -> Column:
    def checked(unchecked: Column) -> Column:
        return F.overlay(
            unchecked, F.format_string("%02d", 98 - _iban_remainder(unchecked)), 3
        )

    return let(_replace_trailing_digits(text, F.concat(F.lit([0, 0]), values)), checked)


def _encode_ssn(text: Column) -> Column:
    """No part is zero, and the area is below 900 and not 666."""
    area, group, serial = (F.split(text, "-")[part].cast("int") for part in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    area_digit = _radix_digit(area - 1 - (area > 666).cast("int"), 898)
    return F.when(
        is_valid,
        F.array(
            area_digit, _radix_digit(group - 1, 99), _radix_digit(serial - 1, 9999)
        ),
    )


def _decode_ssn(_: Column, values: Column) -> Column:
    area = values[0] + 1 + (values[0] >= 665).cast("int")
    return F.format_string("%03d-%02d-%04d", area, values[1] + 1, values[2] + 1)


def _encode_phone(text: Column) -> Column:
    """Only the last ten numerals change, so a number links with and without its country code."""
    numerals = _extract_digits(text)
    changed = F.least(F.size(numerals), F.lit(10))
    return _to_base10_digits(F.slice(numerals, -changed, changed))


def _octet_range(octet: Column) -> tuple[Column, Column]:
    """The first of the octets with as many numerals as this one, and how many there are."""
    first = F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    return first, F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156)


def _encode_ip(text: Column) -> Column:
    def digit(octet: Column) -> Column:
        first, count = _octet_range(octet)
        return _radix_digit(octet - first, count)

    octets = F.split(text, r"\.").cast("array<int>")
    return F.when(F.array_max(octets) <= 255, F.transform(octets, digit))


def _decode_ip(text: Column, values: Column) -> Column:
    def octet(old: Column, value: Column) -> Column:
        return F.lpad(
            (_octet_range(old.cast("int"))[0] + value).cast("string"),
            F.length(old),
            "0",
        )

    return F.array_join(F.zip_with(F.split(text, r"\."), values, octet), ".")


def _days_with_same_ambiguity(day: Column) -> Column:
    """The days of a cycle that are on the same side of the 12th of their month as this one.

    Only up to the 12th can a day be taken for a month. A pseudonym stays on its side, so it is
    read in the same layout as its value, and two dates never get the same text.
    """
    sides = ([], [])
    for number in range(_DAYS_PER_LEAP_CYCLE):
        sides[(_FIRST_DAY + timedelta(number)).day > 12].append(str(number))
    early, late = (
        F.split(F.lit(" ".join(days)), " ").cast("array<int>") for days in sides
    )
    return F.when(F.day(day) > 12, late).otherwise(early)


def _date_pii_type(pattern: str, *layouts: str) -> PiiType:
    """A date is read, and its pseudonym written, in the first of the layouts that fits."""

    def parsed(text: Column) -> Column:
        return F.coalesce(*(F.try_to_date(text, layout) for layout in layouts))

    def digits(day: Column) -> Column:
        number = F.datediff(day, F.lit(_FIRST_DAY))
        alike = _days_with_same_ambiguity(day)
        cycle = _radix_digit(F.floor(number / _DAYS_PER_LEAP_CYCLE), _LEAP_CYCLES)
        place = _radix_digit(
            F.array_position(alike, number % _DAYS_PER_LEAP_CYCLE) - 1, F.size(alike)
        )
        return F.when(
            number.between(0, _LEAP_CYCLES * _DAYS_PER_LEAP_CYCLE - 1),
            F.array(cycle, place),
        )

    def encode(text: Column) -> Column:
        return let(parsed(text), digits)

    def decode(text: Column, values: Column) -> Column:
        number = (
            values[0] * _DAYS_PER_LEAP_CYCLE
            + _days_with_same_ambiguity(parsed(text))[values[1]]
        )
        day = F.date_add(F.lit(_FIRST_DAY), number)
        fits = {layout: F.try_to_date(text, layout).isNotNull() for layout in layouts}
        return F.coalesce(
            *(F.when(fits[layout], F.date_format(day, layout)) for layout in layouts)
        )

    return PiiType("date", pattern, encode, decode)


def _alphabet_pii_type(
    name: str,
    before: str,
    private: str,
    after: str = "",
    alphabets: Sequence[str] = _ALPHABETS,
) -> PiiType:
    """A kind without a check: the characters of ``private`` change, and what is around it stays."""

    def part(text: Column, number: int) -> Column:
        return F.regexp_extract(text, f"^({before})({private})({after})$", number)

    def alphabet(character: Column) -> Column:
        own = F.filter(
            F.lit(list(alphabets)), lambda letters: F.contains(letters, character)
        )
        return F.coalesce(F.get(own, 0), character)

    def digit(character: Column) -> Column:
        return let(
            alphabet(character),
            lambda own: _radix_digit(F.position(character, own) - 1, F.length(own)),
        )

    def decode(text: Column, values: Column) -> Column:
        spelled = F.zip_with(
            _characters(part(text, 2)),
            values,
            lambda old, value: F.substr(alphabet(old), value + 1, F.lit(1)),
        )
        return F.concat(part(text, 1), F.array_join(spelled, ""), part(text, 3))

    def encode(text: Column) -> Column:
        return F.transform(_characters(part(text, 2)), digit)

    return PiiType(name, before + private + after, encode, decode)


# A value does not start inside a word, nor a number inside a longer number.
_VALUE_START = r"(?<![\p{L}\p{N}])"
_NUMBER_END = r"(?![\p{L}\p{N}]|[.-][0-9]|/[0-9]+/)"
_ISO_DATE_END = f"{_NUMBER_END}|(?=T[0-9]{{2}}:)"

_HEX_GROUP = "[0-9A-Fa-f]{1,4}+"
_HEX_PAIR = "[0-9A-Fa-f]{2}"
_HEX_END = r"(?![\p{L}\p{N}]|:[0-9A-Fa-f:])"


def _number_pattern(pattern: str, end: str = _NUMBER_END) -> str:
    return rf"(?=[0-9+(])(?<![0-9][.-])(?:{pattern})(?:{end})"


PII_TYPES = (
    _alphabet_pii_type(
        "email",
        "",
        r"[\p{L}0-9][\p{L}0-9._%+-]{0,63}+",
        r"@(?:[\p{L}0-9-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    _alphabet_pii_type(
        "access_key", "(?:AKIA|ASIA)", "[0-9A-Z]{16}", "(?![0-9A-Za-z])"
    ),
    _alphabet_pii_type(
        "credential",
        r"""(?i:api[_-]?key|passw(?:or)?d|secret|token)["']? ?[=:] ?["']?""",
        r"(?=[A-Za-z_/+-]{0,255}[0-9])[0-9A-Za-z_/+-]{8,256}+",
    ),
    # The first group, which stays, marks a global, private or link-local address.
    _alphabet_pii_type(
        "ipv6",
        "(?i:[23][0-9a-f]{3}|f[cde][0-9a-f]{2}):",
        f"(?:{_HEX_GROUP}(?::{_HEX_GROUP}){{6}}|(?:{_HEX_GROUP}:){{0,5}}(?::{_HEX_GROUP}){{1,6}})",
        _HEX_END,
        _HEX_ALPHABETS,
    ),
    _alphabet_pii_type(
        "mac",
        rf"(?<!\b{_HEX_PAIR}:)",
        f"{_HEX_PAIR}(?::{_HEX_PAIR}){{5}}",
        _HEX_END,
        _HEX_ALPHABETS,
    ),
    PiiType(
        "iban",
        "[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}"
        "| [0-9A-Z]{4}(?: (?![A-Z]{4})[0-9A-Z]{4}){1,6}(?: [0-9A-Z]{0,2}[0-9])?)(?![0-9A-Za-z])",
        _encode_iban,
        _decode_iban,
    ),
    PiiType(
        "card",
        _number_pattern(
            "[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
        ),
        _encode_card,
        _decode_card,
    ),
    PiiType(
        "ssn", _number_pattern("[0-9]{3}-[0-9]{2}-[0-9]{4}"), _encode_ssn, _decode_ssn
    ),
    PiiType(
        "ip", _number_pattern(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"), _encode_ip, _decode_ip
    ),
    _date_pii_type(
        _number_pattern("[0-9]{4}-[0-9]{2}-[0-9]{2}", _ISO_DATE_END), "yyyy-MM-dd"
    ),
    _date_pii_type(
        _number_pattern("[0-9]{2}/[0-9]{2}/[0-9]{4}"), "MM/dd/yyyy", "dd/MM/yyyy"
    ),
    _date_pii_type(_number_pattern(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}"), "dd.MM.yyyy"),
    PiiType(
        "phone",
        _number_pattern(
            r"(?:\+[0-9]{1,3}[ .-]?|1-)?"
            r"(?:\([0-9]{3}\) ?[0-9]{3}[ .-]|[0-9]{3}[ .-][0-9]{3}[.-])[0-9]{4}"
            r"|\+[0-9](?:(?: (?![0-9]{1,2}:[0-9A-Fa-f])|-| ?\(|\) ?)?[0-9]){7,14}"
        ),
        _encode_phone,
        _replace_trailing_digits,
    ),
)


def pseudonymize(
    docs: DataFrame,
    secret: str,
    kinds: Sequence[PiiType] = PII_TYPES,
    report: str | None = None,
) -> DataFrame:
    """Replace the personal data in ``text``. A column ``report`` lists the kind of each value.

    All else stays as it is, including look-alikes that fail their check. Each row is handled
    alone, whatever its other columns hold. A null text stays null, with no kinds. As with any
    permutation, a value is its own pseudonym with a chance of one in the size of its format.
    """
    return _transform_documents(docs, secret, kinds, report, direction=1)


def restore(
    docs: DataFrame, secret: str, kinds: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Undo ``pseudonymize``, given the same secret and kinds."""
    return _transform_documents(docs, secret, kinds, None, direction=-1)


def _transform_documents(
    docs: DataFrame,
    secret: str,
    kinds: Sequence[PiiType],
    report: str | None,
    direction: int,
) -> DataFrame:
    if not secret:
        raise ValueError(
            "pseudonyms need a secret: without one, anybody can reverse them"
        )
    key = temp_column_name()
    result = temp_column_name()
    # The key travels as a one-row table, because a literal would be printed in plans and logs.
    key_table = docs.sparkSession.sql(
        "VALUES (?)", [hashlib.sha256(secret.encode()).hexdigest()]
    )
    once = F.explode(
        F.array(_transform_text(F.col("text"), F.col(key), kinds, direction))
    )
    both = docs.withColumn(key, key_table.scalar()).withColumn(result, once)
    reported = {report: F.col(result).kinds} if report else {}
    return both.withColumns({"text": F.col(result).text, **reported}).drop(key, result)


def _transform_text(
    text: Column, key: Column, kinds: Sequence[PiiType], direction: int
) -> Column:
    """A struct of the new ``text`` and the ``kinds`` of the values that were replaced."""
    any_kind = f"{_VALUE_START}(?:{'|'.join(kind.pattern for kind in kinds)})"

    def classify(match: Column) -> Column:
        def as_kind(number: int, kind: PiiType) -> Column:
            fields = {"number": number, "name": kind.name, "digits": kind.encode(match)}
            encoded = F.struct(
                *(F.lit(value).alias(name) for name, value in fields.items())
            )
            return F.when(match.rlike(f"^(?:{kind.pattern})$"), encoded)

        return F.coalesce(*(as_kind(number, kind) for number, kind in enumerate(kinds)))

    def replace(match: Column, found: Column) -> Column:
        def decode(values: Column) -> Column:
            written = enumerate(kind.decode(match, values) for kind in kinds)
            return F.coalesce(
                *(F.when(found.number == n, value) for n, value in written)
            )

        values = _feistel(found.digits, F.concat(key, found["name"]), direction)
        replaced = F.struct(
            let(values, decode).alias("text"), found["name"].alias("kind")
        )
        unchanged = F.struct(
            match.alias("text"), F.lit(None).cast("string").alias("kind")
        )
        return F.when(found.digits.isNotNull(), replaced).otherwise(unchanged)

    def assemble(results: Column) -> Column:
        rewritten = _interleave(F.split(text, any_kind), results.text)
        whole = F.when(F.size(results) > 0, rewritten).otherwise(text)
        names = F.coalesce(F.array_compact(results.kind), F.array())
        return F.struct(whole.alias("text"), names.alias("kinds"))

    results = F.transform(
        F.regexp_extract_all(text, F.lit(any_kind), 0),
        lambda match: let(classify(match), lambda found: replace(match, found)),
    )
    return let(results, assemble)


def _feistel(digits: Column, key: Column, direction: int) -> Column:
    """Permute the values of mixed-radix digits; direction -1 is the inverse of direction 1.

    The two halves are the digits in even and in odd places. In turn, each is shifted by amounts
    drawn from the SHA-256 of the key and the other half.
    """

    def one_round(values: Column, number: Column) -> Column:
        def shift(seed: Column, value: Column, at: Column) -> Column:
            drawn = F.left(F.sha2(F.concat_ws(":", seed, at), 256), F.lit(12))
            moved = value + direction * F.conv(drawn, 16, 10).cast("long")
            shifted = F.pmod(moved, digits[at].radix).cast("int")
            return F.when(at % 2 == number % 2, shifted).otherwise(value)

        other_half = F.filter(values, lambda _, at: at % 2 != number % 2).cast(
            "array<string>"
        )
        seed = F.concat_ws(
            ":", key, number, digits.radix.cast("array<string>"), other_half
        )
        return let(
            F.sha2(seed, 256),
            lambda seed: F.transform(values, lambda v, at: shift(seed, v, at)),
        )

    return F.aggregate(
        F.lit(list(range(_FEISTEL_ROUNDS))[::direction]), digits.value, one_round
    )
