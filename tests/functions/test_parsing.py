"""Parser tests. The malformed inputs are synthetic and cover each format's edge cases."""

import datetime as dt
import decimal
import random
import re
from decimal import Decimal

from cardmart.functions import parsing
from tests.builders import apply_rule


def check(spark, parser, valid: dict, invalid: list) -> None:
    expected = valid | dict.fromkeys([*invalid, "", None])
    assert apply_rule(spark, parser, expected) == expected


def test_read_id_accepts_only_64_bit_integers(spark):
    valid = {"007": 7, " 7 ": 7, "+7": 7, "-7": -7, "9223372036854775807": 2**63 - 1}
    invalid = [
        "7.0",
        "1e2",
        "\t7",
        "7\n",
        "9223372036854775808",
        "1٧1",
        "7 7",
        "1_0",
        "-",
    ]
    check(spark, parsing.read_id, valid, invalid)


def test_read_time_accepts_only_valid_timestamps_without_time_zone(spark):
    valid = {
        "2024-02-29": dt.datetime(2024, 2, 29),
        " 2024-02-29T23:59 ": dt.datetime(2024, 2, 29, 23, 59),
        "2023-03-12 02:30:01": dt.datetime(2023, 3, 12, 2, 30, 1),
        "0001-01-01": dt.datetime(1, 1, 1),
    }
    invalid = [
        "2023-02-29",
        "2024",
        "2024-1-1",
        "0000-01-01",
        "2024-01-01 24:00",
        "2024-01-01 10",
        "2024-01-01 10:00:60",
        "2024-01-01 10:00:00.5",
        "2024-01-01T10:00Z",
        "2024-01-01\n",
        "now",
    ]
    check(spark, parsing.read_time, valid, invalid)


def test_read_amount_rounds_half_away_from_zero(spark):
    valid = {
        "$1,234.50": "1234.50",
        "$-7.00": "-7",
        "-$7.00": "-7",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999999999999999999999999999": "1",
        ".5": "0.5",
        "5.": "5",
        "1e2": "100",
        "\u00a0$ 3\t": "3",
        "9999999999999999.99": "9999999999999999.99",
        "0e99": "0",
        "1e-999999999999": "0",
        "1e-00002": "0.01",
        "0" * 60 + "1": "1",
    }
    invalid = [
        "5k",
        "5d",
        "NaN",
        "inf",
        "$",
        ".",
        "1e",
        "1e16",
        "1e999999999",
        "1.2.3",
        "€5",
    ]
    check(
        spark, parsing.read_amount, {k: Decimal(v) for k, v in valid.items()}, invalid
    )


def test_read_truncated_is_exact_for_any_input_length(spark):
    valid = {
        "12.9": 12,
        "-12.9": -12,
        ".9": 0,
        "1." + "9" * 50: 1,
        "1.2345e3": 1234,
        "125e-1": 12,
        " 9.900000000000001E+15 ": 9900000000000001,
        "9" * 28: 10**28 - 1,
        "5e-99999999999": 0,
    }
    check(
        spark,
        parsing.read_truncated,
        valid,
        ["1e28", "1e99999999999", "x", "e5", "1_000"],
    )


def test_read_rounded_rejects_32_bit_overflow(spark):
    valid = {
        "12.0": 12,
        " 7 ": 7,
        "1e2": 100,
        "2.5": 3,
        "-2.5": -3,
        "2147483647.4": 2**31 - 1,
    }
    check(spark, parsing.read_rounded, valid, ["2147483647.5", "x"])


def test_read_scaled_rounds_after_scaling(spark):
    valid = {"1.5K": "1500", "-2m": "-2000000", "0.000005k": "0.01", "1e1 k": "10000"}
    invalid = ["k", "5", "5kk", "1e13k"]
    check(
        spark, parsing.read_scaled, {k: Decimal(v) for k, v in valid.items()}, invalid
    )


def test_read_yes_no_accepts_only_yes_and_no(spark):
    check(spark, parsing.read_yes_no, {"\tyEs ": True, "NO": False}, ["Y", "true", "1"])


def test_read_short_month_pivots_two_digit_years_at_69(spark):
    valid = {
        "Jan-68": dt.date(2068, 1, 1),
        "Jan-69": dt.date(1969, 1, 1),
        "dEC-05": dt.date(2005, 12, 1),
    }
    invalid = ["January-05", "Jan-5", "Jan-2005", " Jan-05", "Foo-05"]
    check(spark, parsing.read_short_month, valid, invalid)


def test_parsers_match_python_reference_on_random_input(spark):
    rng = random.Random(6)
    tokens = [*"0015599..-+eE \t\u00a0\x7fd", "00000", "99999999", "4999999999"]
    texts = {"".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(30_000)}
    texts = [text for text in texts if not re.search("[eE][+-]?[0-9]{4}", text)]

    def parse_id(text):
        is_valid = (
            re.fullmatch(" *[+-]?[0-9]+ *", text) and -(2**63) <= int(text) < 2**63
        )
        return int(text) if is_valid else None

    def parse_number(text, quantum, rounding, limit):
        with decimal.localcontext(
            decimal.Context(prec=60, rounding=rounding, traps=[])
        ):
            value = Decimal(text).quantize(Decimal(quantum))
            return value if value.is_finite() and abs(value) < limit else None

    reference_parsers = {
        parsing.read_id: parse_id,
        parsing.read_decimal: lambda text: parse_number(
            text, "0.01", decimal.ROUND_HALF_UP, 10**16
        ),
        parsing.read_truncated: lambda text: parse_number(
            text, "1", decimal.ROUND_DOWN, 10**28
        ),
    }
    for parser, reference in reference_parsers.items():
        assert apply_rule(spark, parser, texts) == {
            text: reference(text) for text in texts
        }
