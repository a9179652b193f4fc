"""Parsers for incomes, debts and credit limits, which are entered as free text.

Each parser returns a struct of the ``value`` and the ``outcome``, which names the matching rule.
Cleaning uses the value and the parse report shows both, so the two always stay consistent.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmart.functions.binding import let
from cardmart.functions.money import MONEY_TYPE
from cardmart.functions.parsing import (
    read_decimal,
    read_scaled,
    strip_currency_formatting,
)
from cardmart.functions.text import strip

# Case-insensitive values that the card file uses for unknown or spelled-out credit limits.
LIMIT_PLACEHOLDERS = ("", "n/a", "error_value", "limit_unknown", "9999999")
LIMITS_IN_WORDS = {"ten thousand": 10_000}


def read_income(text: Column) -> Column:
    """Parse an income or debt, preserving its sign. Missing or unparseable values become 0."""

    def build_rules(normalized: Column) -> list[Column]:
        return [
            _result_if_parsed(read_decimal(normalized), "plain"),
            _result_if_parsed(read_scaled(normalized), "scaled"),
            _make_parse_result(0, "unreadable"),
        ]

    return _parse_with_rules(text, build_rules)


def read_credit_limit(text: Column) -> Column:
    """Parse a credit limit. Missing values become 0; placeholders and invalid values become null.

    Plain numbers are converted to their absolute value; those with a ``k`` or ``m`` suffix keep
    their sign.
    """

    def build_rules(normalized: Column) -> list[Column]:
        return [
            F.when(
                normalized.isin(*LIMIT_PLACEHOLDERS),
                _make_parse_result(None, "placeholder"),
            ),
            *(
                F.when(normalized == k, _make_parse_result(v, "words"))
                for k, v in LIMITS_IN_WORDS.items()
            ),
            _result_if_parsed(F.abs(read_decimal(normalized)), "plain"),
            _result_if_parsed(read_scaled(normalized), "scaled"),
            _make_parse_result(None, "unreadable"),
        ]

    return _parse_with_rules(text, build_rules)


def _parse_with_rules(
    text: Column, build_rules: Callable[[Column], list[Column]]
) -> Column:
    """Trim, remove currency formatting and lowercase, then apply the first matching rule."""
    normalized = F.lower(strip_currency_formatting(strip(text)))
    result = let(normalized, lambda value: F.coalesce(*build_rules(value)))
    return F.when(text.isNull(), _make_parse_result(0, "missing")).otherwise(result)


def _result_if_parsed(value: Column, outcome: str) -> Column:
    return let(
        value,
        lambda number: F.when(number.isNotNull(), _make_parse_result(number, outcome)),
    )


def _make_parse_result(value: Column | int | None, outcome: str) -> Column:
    return F.struct(
        F.lit(value).cast(MONEY_TYPE).alias("value"), F.lit(outcome).alias("outcome")
    )
