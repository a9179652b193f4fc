"""Parsers that convert source strings to typed values.

Each returns null for input that is malformed or overflows the target type. Formats are validated
by regex because Spark's casts are more lenient: they accept ``5d``, ``NaN``, a year without a
month, or a timestamp with a time zone. Numeric values are never converted through floating point.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmart.functions.calendar import MONTH_NAMES
from cardmart.functions.money import MONEY_TYPE
from cardmart.functions.text import strip

_ID_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
_TIMESTAMP_PATTERN = r"^ *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)? *+\z"

_PLAIN_DECIMAL_PATTERN = r"^-?[0-9]++\.?[0-9]*+\z"
_MANTISSA_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = (
    r"(?U)^\s*+([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\s*+\z"
)
# Casting expands the exponent, so only exponents of up to four digits are cast. Beyond that, a
# number either overflows every column type or rounds to zero.
_CASTABLE_PATTERN = (
    rf"(?U)^\s*+([+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,4}})?)\s*+\z"
)
_ZERO_WITH_EXPONENT_PATTERN = rf"(?=[0.]++[eE]){_MANTISSA_PATTERN}[eE]\+?[0-9]"
_ZERO_OR_UNDERFLOW_PATTERN = rf"(?U)^\s*+[+-]?(?:{_ZERO_WITH_EXPONENT_PATTERN}|{_MANTISSA_PATTERN}[eE]-0*+[0-9]{{5}})"
_MAX_DIGITS = 28


def read_id(text: Column) -> Column:
    """Parse a signed 64-bit integer, ignoring surrounding spaces. ``007`` is 7; ``7.0`` is null."""
    # The cast is only too lenient at either end of the string, so skip the regex when both ends are
    # digits. With five ids per payment, this cuts the time to parse a payment by a third.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    has_digits_at_ends = (text >= "0") & (text < ":") & last_byte.between(b"0", b"9")
    return F.when(has_digits_at_ends | text.rlike(_ID_PATTERN), text.try_cast("bigint"))


def read_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD``, optionally with ``HH:MM`` or ``HH:MM:SS``, as a ``timestamp_ntz``."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def is_number(text: Column) -> Column:
    """Check whether a string is a number of any magnitude, such as ``12.0``, ``.5`` or ``1e2``."""
    return text.rlike(_NUMBER_PATTERN)


def read_decimal(text: Column, decimal_type: str = MONEY_TYPE) -> Column:
    """Parse a number, rounding half away from zero to the scale of ``decimal_type``."""
    castable_text = F.nullif(F.regexp_extract(text, _CASTABLE_PATTERN, 1), F.lit(""))
    zero = F.when(
        is_number(text) & text.rlike(_ZERO_OR_UNDERFLOW_PATTERN),
        F.lit(0).cast(decimal_type),
    )
    fallback = F.coalesce(castable_text.try_cast(decimal_type), zero)
    return F.when(
        text.rlike(_PLAIN_DECIMAL_PATTERN), text.try_cast(decimal_type)
    ).otherwise(fallback)


def read_rounded(text: Column) -> Column:
    """Parse a number, rounding half away from zero to a 32-bit integer."""
    return read_decimal(text, "decimal(10,0)").try_cast("int")


def read_truncated(text: Column) -> Column:
    """Parse a number, truncating toward zero to a decimal of up to 28 digits."""
    integer_part, _ = _split_at_decimal_point(text)
    digits = F.when(
        text.rlike(_PLAIN_DECIMAL_PATTERN), F.substring_index(text, ".", 1)
    ).when(is_number(text), integer_part)
    return digits.try_cast(f"decimal({_MAX_DIGITS},0)")


def is_between(text: Column, lower_bound: int, upper_bound: int) -> Column:
    """Check whether the unrounded number is within two positive, inclusive bounds."""
    integer_part = read_truncated(text)
    _, fraction = _split_at_decimal_point(text)
    return integer_part.between(
        lower_bound, F.lit(upper_bound) - fraction.rlike("[1-9]").cast("int")
    )


def _split_at_decimal_point(text: Column) -> tuple[Column, Column]:
    """Return a number's signed integer digits and fractional digits, after applying the exponent."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, i) for i in (1, 2, 3, 4)
    )
    digits = F.concat(integer_part, fraction)
    point_pos = F.length(integer_part) + F.when(exponent == "", 0).otherwise(
        exponent.cast("double")
    )
    point_pos = F.least(
        F.greatest(point_pos, F.lit(0)), F.length(text) + _MAX_DIGITS
    ).cast("int")
    return F.concat(sign, F.lit("0"), F.rpad(digits, point_pos, "0")), F.substr(
        digits, point_pos + 1
    )


def strip_currency_formatting(text: Column) -> Column:
    """Remove dollar signs and thousands separators."""
    return F.replace(F.replace(text, F.lit("$")), F.lit(","))


def read_amount(text: Column) -> Column:
    """Parse a dollar amount such as ``$1,234.50`` or ``-$7``, rounded to cents."""
    return read_decimal(strip_currency_formatting(text))


def read_scaled(text: Column) -> Column:
    """Parse a number with a ``k`` (thousands) or ``m`` (millions) suffix, rounded to cents."""
    number = F.left(text, F.length(text) - 1)
    suffix = F.lower(F.right(text, F.lit(1)))
    scaled = F.when(suffix == "k", read_decimal(number, "decimal(18,5)") * 1_000).when(
        suffix == "m", read_decimal(number, "decimal(18,8)") * 1_000_000
    )
    return scaled.try_cast(MONEY_TYPE)


def read_yes_no(text: Column) -> Column:
    """Parse case-insensitive ``yes`` or ``no`` as a boolean. ``Y``, ``1`` and ``true`` are null."""
    normalized = F.lower(strip(text))
    return F.when(normalized == "yes", True).when(normalized == "no", False)


def read_short_month(text: Column) -> Column:
    """Parse a month such as ``Aug-28`` to its first day. Years 69 to 99 are 19xx, others 20xx."""
    month_abbrs = [name[:3].lower() for name in MONTH_NAMES]
    month = F.find_in_set(F.lower(F.left(text, F.lit(3))), F.lit(",".join(month_abbrs)))
    year = F.right(text, F.lit(2)).try_cast("int")
    century = F.when(year >= 69, 1900).otherwise(2000)
    is_valid = text.rlike(rf"(?i)^(?:{'|'.join(month_abbrs)})-[0-9]{{2}}\z")
    return F.when(is_valid, F.make_date(century + year, month, F.lit(1)))
