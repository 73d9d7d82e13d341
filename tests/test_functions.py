from datetime import date, timedelta
from decimal import Decimal

import pytest

from fundmill.functions import dates, hashing, parsing, text
from fundmill.functions.sql import literal
from tests.comparing import values
from tests.deliveries import utc_timestamp

# The inputs are synthetic, and many are intentionally malformed.
PARSING_CASES = {
    "date": (
        parsing.parse_date("x"),
        {
            " 2024-02-29 ": date(2024, 2, 29),
            "20250102": date(2025, 1, 2),
            "0001-01-01": date.min,
            "99991231": date.max,
        },
        [
            "2023-02-29",
            "20251301",
            "0000-01-01",
            "2025",
            "2025-1-2",
            "2025-01-02\n",
            "\t2025-01-02",
            "2025-01-02 x",
        ],
    ),
    "timestamp": (
        parsing.parse_timestamp("x"),
        {
            "2025-01-02T03:04:05": utc_timestamp("2025-01-02 03:04:05"),
            " 20250102": utc_timestamp("2025-01-02"),
        },
        [
            "2025-01-02 03:04",
            "2025-01-02 24:00:00",
            "2025-01-02 03:04:05Z",
            "2025-01-02 03:04:05.6",
        ],
    ),
    "decimal": (
        parsing.parse_decimal("x", 5, 4),
        {
            "0.60005": Decimal("0.6001"),
            "-.00005": Decimal("-0.0001"),
            " +1. ": 1,
            "0" * 50 + "1." + "0" * 50: 1,
        },
        ["10", "9.99995", "1e0", "0,5", "60%", ".", "-", "NaN", "١"],
    ),
    "integer": (
        parsing.parse_integer("x"),
        {" +007 ": 7, "-2147483648": -(2**31)},
        ["2147483648", "1.0", "1 2"],
    ),
    "key": (
        text.enterprise_key("x", "STM", "SEC"),
        {
            "STM-SEC-42": "SEC-42",
            "STM-SEC-": "SEC-",
            "STM-SEC-STM-SEC-1 ": "SEC-STM-SEC-1 ",
        },
        [" STM-SEC-1", "stm-sec-1", "SSM-SEC-1", "STM-SEC"],
    ),
    "optional text": (
        text.trim_to_null("x"),
        {" a b ": "a b", " \ta\n": "\ta\n", "\u00a0": "\u00a0"},
        ["  "],
    ),
}


@pytest.mark.parametrize("kind", PARSING_CASES)
def test_parses_valid_strings_and_returns_null_for_invalid(kind, frame):
    expression, valid_cases, invalid_inputs = PARSING_CASES[kind]
    expected = {**valid_cases, **dict.fromkeys([*invalid_inputs, "", None])}
    assert (
        dict(values(frame("x STRING", [(x,) for x in expected]), "x", expression))
        == expected
    )


def test_parse_json_strings_returns_distinct_non_null_strings(frame):
    expected = {
        '["a", null, "a", " A"]': ["a", " A"],
        **dict.fromkeys(
            [
                '["a',
                '["a"] x',
                '["a"]]',
                '["a"], ["b"]',
                '"a"',
                '{"a": 1}',
                "null",
                "",
                None,
            ],
            [],
        ),
    }
    assert (
        dict(
            values(
                frame("x STRING", [(x,) for x in expected]),
                "x",
                parsing.parse_json_strings("x"),
            )
        )
        == expected
    )


def test_canonical_key_requires_prefix_and_ascii_digits(frame):
    keys = frame(
        "x STRING",
        [("P-1",), ("P-",), ("P-1a",), ("P-1\n",), ("P-1 ",), ("P-٣",), ("PG-1",)],
    )
    assert values(keys.where(text.is_canonical_key("x", "P"))) == ["P-1"]


@pytest.mark.parametrize(
    "value",
    [
        'it\'s \\n ${spark.master} "%_"\n',
        -3,
        Decimal("0.001"),
        date(2025, 1, 2),
        utc_timestamp("2025-01-02 03:04:05.6"),
    ],
)
def test_literals_round_trip(value, spark):
    assert values(spark.range(1), literal(value)) == [value]


def test_row_hash_avoids_concatenation_collisions(frame):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a|", "b"),
        ("a", "|b"),
        (None, None),
        ("", ""),
    ]
    assert len(
        set(values(frame("x STRING, y STRING", pairs), hashing.row_hash(["x", "y"])))
    ) == len(pairs)


def test_time_differences_count_unit_boundaries_crossed(frame):
    intervals = [
        (
            utc_timestamp("2025-01-01 23:59:59.9"),
            utc_timestamp("2025-01-02 00:00:00.1"),
        ),
        (
            utc_timestamp("1969-12-31 23:59:59.9"),
            utc_timestamp("1970-01-01 00:00:00.1"),
        ),
    ]
    expressions = (
        dates.utc_date("a"),
        dates.seconds_between("a", "b"),
        dates.minutes_between("a", "b"),
    )
    assert values(frame("a TIMESTAMP, b TIMESTAMP", intervals), *expressions) == [
        (date(1969, 12, 31), 1, 1),
        (date(2025, 1, 1), 1, 1),
    ]


def test_business_days_are_numbered_without_gaps(frame):
    days = frame(
        "d DATE", [(date(1969, 12, 20) + timedelta(n),) for n in range(28)]
    ).where(dates.is_business_day("d"))
    day_number_expr = dates.business_day_number("d")
    day_numbers = values(days, day_number_expr)
    assert day_numbers == list(range(day_numbers[0], day_numbers[0] + 20))
    assert values(days, dates.business_day_from_number(day_number_expr)) == values(days)
