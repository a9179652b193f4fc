"""Exact decimal sums and ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

_BILLION = 10**9


def total(amount: Column | str) -> Column:
    """Aggregate function: sum the amounts, returning null if all are null."""
    return F.sum(amount).cast(TOTAL_TYPE)


def to_cents(amount: Column) -> Column:
    """Convert a ``MONEY_TYPE`` amount to integer cents."""
    return (amount * 100).cast("bigint")


def sum_cents_as_dollars(cents: Column) -> Column:
    """Aggregate function: sum integer cents (see ``to_cents``) and return the total in dollars.

    Spark deserializes and reserializes a wide decimal sum for every row, but updates integer sums
    in place. Billions of cents and the remainder are summed separately, so nine billion
    maximum-value amounts fit without overflow.
    """
    billions = F.sum(F.call_function("div", cents, F.lit(_BILLION))).cast(
        "decimal(19,0)"
    )
    return ((billions * _BILLION + F.sum(cents % _BILLION)) * Decimal("0.01")).cast(
        TOTAL_TYPE
    )


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null with 0 and cast to ``TOTAL_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total_or_zero(amount: Column | str) -> Column:
    """Aggregate function: sum the amounts, returning 0 if all are null."""
    return coalesce_zero(F.sum(amount))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round half away from zero to two decimals; null for a zero denominator."""
    return _divide_and_round(numerator, denominator, factor=1)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded like ``ratio``."""
    return _divide_and_round(numerator, denominator, factor=100)


def _divide_and_round(numerator: Column, denominator: Column, factor: int) -> Column:
    # Decimal division rounds to six places, and double rounding can add a cent. Subtracting the
    # remainder first truncates the quotient to three places, so the division is exact.
    scaled_numerator = numerator.cast(TOTAL_TYPE) * (1000 * factor)
    divisor = denominator.cast(TOTAL_TYPE)
    truncated = F.try_divide(
        scaled_numerator - F.try_mod(scaled_numerator, divisor), divisor * 1000
    )
    return truncated.try_cast(MONEY_TYPE)
