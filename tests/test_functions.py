from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from fixledger.functions import text
from fixledger.functions.dates import safe_date, serial_to_timestamp
from fixledger.functions.formats import format_value
from fixledger.functions.hosts import (
    extract_hosts,
    extract_host,
    invalid_host_reason,
    normalize_host,
)
from fixledger.functions.numbers import parse_number
from fixledger.operators.rules import decimal_number
from tests.support import table

# (target, extracted host, normalized host, reason the normalized host is invalid)
TARGETS = [
    ("sql01", "SQL01", "SQL01", None),
    ("SQL01.corp.example", "SQL01", "SQL01", None),
    ("SQL01.corp.example:master", "SQL01", "SQL01", None),
    ("SQL01.other.example", "SQL01", "SQL01.OTHER.EXAMPLE", "bad_characters"),
    (r"SQL01\INST1", None, "SQL01", None),
    (r"SQL01\C:\data", "SQL01", "SQL01", None),
    (r"SQL01:C:\x", None, "SQL01", None),
    ("SQL01:file:log.ldf", None, "SQL01", None),
    ('"SQL01"', "SQL01", '"SQL01"', "bad_characters"),
    ("\nSQL01", "SQL01", "\nSQL01", "bad_characters"),
    ("SQL01\n", "SQL01", "SQL01\n", "bad_characters"),
    (r"C:\temp", None, "C:", "too_short"),
    ("None", None, "NONE", None),
    ("SALESDB", None, "SALESDB", "database_name"),
    ("APPDBL", "APPDBL", "APPDBL", None),
    ("SQL_01", None, "SQL_01", "bad_characters"),
    ("AB", None, "AB", "too_short"),
    ("AB:master", "AB", "AB", "too_short"),
    (":master", None, "", "too_short"),
    ("localhost", "LOCALHOST", "LOCALHOST", None),
    ("10.1.2.3", "10", "10.1.2.3", "bad_characters"),
    ("a1.b2.corp.example", "A1", "A1.B2", "bad_characters"),
    ("straße", None, "STRASSE", None),
]


def evaluate(spark, expression, values, data_type="string") -> list:
    """Evaluate the expression with each value as column ``x`` and return the results."""
    df = table(spark, f"x {data_type}", [(value,) for value in values])
    return df.select(expression).toArrow().column(0).to_pylist()


def assert_maps(spark, expression, expected: dict) -> None:
    assert dict(zip(expected, evaluate(spark, expression, expected))) == expected


def test_host_extraction_and_normalization_parse_targets_differently(spark):
    normalized = normalize_host("x", ".corp.example")
    for index, expression in enumerate(
        [extract_host("x"), normalized, invalid_host_reason(normalized)], 1
    ):
        assert_maps(spark, expression, {case[0]: case[index] for case in TARGETS})


def test_extract_hosts_accepts_ignore_words_and_home_domain(spark):
    hosts = extract_hosts("x", ["LocalHost"], ".corp.example")
    assert_maps(
        spark,
        hosts,
        {
            "localhost;none;a1.b2.corp.example;sql01..CORP.example;x1.y": [
                "NONE",
                "SQL01",
                "X1",
            ]
        },
    )


def test_normalize_host_keeps_domain_when_home_domain_is_unset(spark):
    assert_maps(
        spark, normalize_host("x"), {"sql01.corp.example:db": "SQL01.CORP.EXAMPLE"}
    )


def test_blank_and_null_string_handling(spark):
    assert_maps(
        spark,
        text.safe_string("x"),
        {"\u3000 a b\n\xa0": "a b", "\t": None, "\u200b": "\u200b", None: None},
    )
    assert_maps(spark, text.value_or_default("x", "d"), {"": "d", None: "d", " ": " "})
    assert_maps(spark, text.is_blank("x"), {None: True, "  ": True, "\t": False})
    assert_maps(
        spark, text.count_delimited_values("x"), {None: 0, " ; ;": 0, "a b;;\t;a b": 3}
    )


def test_only_star_and_question_mark_are_wildcards(spark):
    assert_maps(
        spark,
        text.matches_wildcard("x", r"a?%_\*"),
        {"AB%_\\\nc": True, "abc_\\": False, "ab%c\\": False},
    )


def test_safe_date_parses_date_strings(spark):
    expected = {
        " 2024-01-15 ": datetime(2024, 1, 15),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "3/9/2025 2:30": datetime(2025, 3, 9, 2, 30),
        "mar 5, 2025": datetime(2025, 3, 5),
        "1/1/1900": datetime(1900, 1, 1),
        **dict.fromkeys(
            [
                "1900-01-01",
                "invalid-date",
                "2025-02-29",
                "2025-01-01 23:59:60",
                "2025",
                None,
            ]
        ),
    }
    assert_maps(spark, safe_date("x"), expected)
    assert_maps(
        spark,
        safe_date("x", ["1/1/1900"]),
        {"1/1/1900": None, "1900-01-01": datetime(1900, 1, 1)},
    )


def test_serial_dates_convert_to_timestamps(spark):
    expected = {
        "0": datetime(1899, 12, 30),
        "4.5E4": datetime(2023, 3, 15),
        "45000.00015625": datetime(2023, 3, 15, 0, 0, 14),
        "45000.9999999": datetime(2023, 3, 16),
        **dict.fromkeys(["3000000", "1e300", "soon"]),
    }
    assert_maps(spark, serial_to_timestamp("x"), expected)


def test_parse_number_handles_formatted_and_invalid_strings(spark):
    unparseable = dict.fromkeys(["(-5)", "$-5", "50%", "NaN", "1e999", "1d", "", None])
    assert_maps(
        spark,
        parse_number("x"),
        {" 1,200.5 ": 1200.5, "($2e2)": -200.0, "-$3": -3.0, **unparseable},
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.decimals(-(10**9) + 1, 10**9 - 1, places=6), min_size=50, max_size=200)
)
def test_number_formats_round_half_away_from_zero(spark, numbers):
    numbers = numbers + [
        Decimal(digits).scaleb(power)
        for digits in range(1005, 10_000, 70)
        for power in range(-6, 6)
    ]

    def format_expected(number: Decimal) -> list[str]:
        amount = number.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
        three_sig_figs = Context(3, ROUND_HALF_UP).plus(number)
        return [
            f"{amount:f}",
            f"(${-amount:,})" if amount < 0 else f"${amount:,}",
            f"{float(three_sig_figs):.2E}",
        ]

    formatted = array(
        *(format_value("x", name) for name in ("number", "currency", "scientific"))
    )
    assert evaluate(spark, formatted, numbers, "decimal(15, 6)") == list(
        map(format_expected, numbers)
    )


def test_number_formats_support_very_large_values(spark):
    formatted = array(
        *(format_value("x", name) for name in ("number", "percentage", "currency"))
    )
    assert evaluate(spark, formatted, [1e22, -1e60, float("inf")], "double") == [
        [f"{10**22}.00", f"{10**24}.00%", f"${10**22:,}.00"],
        [f"-{10**60}.00", f"-{10**62}.00%", f"(${10**60:,}.00)"],
        ["Infinity", "Infinity%", "$Infinity"],
    ]
    integer_part = int("123456789" * 3 + "123")
    [actual] = evaluate(
        spark, formatted, [Decimal(f"{integer_part}.125")], "decimal(33, 3)"
    )
    assert actual == [
        f"{integer_part}.13",
        f"{integer_part}12.50%",
        f"${integer_part:,}.13",
    ]


@pytest.mark.parametrize(
    ("low", "high"),
    [(0, None), (None, 7), (-(10**29), 10**29), (-2.5, -0.25), (0.1, 10**45)],
)
def test_decimal_rule_validates_arbitrary_precision_numbers(spark, low, high):
    values = [
        "0",
        "0.000",
        "0.1",
        "0.09" + "9" * 40,
        "0.25",
        "002.50",
        "7",
        "7." + "0" * 40 + "1",
        "9" * 30,
        "9" * 50,
    ]
    numerals = [
        sign + value
        for sign in ("", "-")
        for value in (*values, str(10**29), str(10**29 + 1))
    ]

    def is_valid(numeral: str) -> bool:
        meets_min = low is None or (
            Decimal(numeral) >= Decimal(str(low)) and (low < 0 or numeral[0] != "-")
        )
        return meets_min and (high is None or Decimal(numeral) <= Decimal(str(high)))

    assert_maps(
        spark,
        ~decimal_number("x", low, high).broken,
        {numeral: is_valid(numeral) for numeral in numerals},
    )
