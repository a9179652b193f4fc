"""Cleaning rules for the card file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.cleaning.labels import CARD_LABEL_NORMALIZERS, UNKNOWN, standardize_labels
from cardmart.cleaning.money_fields import read_credit_limit
from cardmart.functions.binding import built_once, let
from cardmart.functions.calendar import month_label
from cardmart.functions.parsing import (
    read_rounded,
    read_short_month,
    read_truncated,
    read_yes_no,
)
from cardmart.operators.screening import StrictColumns
from cardmart.operators.survivors import keep_last
from cardmart.schemas import CARD_COLUMNS

MONTH_COLUMNS = ("expires", "acct_open_date")
SECURITY_CODE_LENGTH = 3


def whole_id(text: Column) -> Column:
    """Parse an integer id that may have been exported as a float, such as ``12.0``."""
    return read_truncated(text).try_cast("bigint")


def card_digits(text: Column) -> Column:
    """Return the exact digit string of a number that may have been exported as a float."""
    return read_truncated(text).cast("string")


def security_code(digits: Column) -> Column:
    """Left-pad a security code to restore its leading zeros. Longer codes are never truncated."""
    width = F.greatest(F.length(digits), F.lit(SECURITY_CODE_LENGTH))
    padded_negative = F.concat(
        F.lit("-"), F.lpad(F.substr(digits, F.lit(2)), width - 1, "0")
    )
    return F.when(digits.startswith("-"), padded_negative).otherwise(
        F.lpad(digits, width, "0")
    )


def month_or_unknown(text: Column) -> Column:
    """Reformat a month such as ``Aug-28`` as ``08/2028``, or return ``Unknown`` if unparseable."""
    return F.coalesce(let(read_short_month(text), month_label), F.lit(UNKNOWN))


STRICT = StrictColumns(
    {"client_id": whole_id, "card_number": card_digits, "cvv": card_digits},
    required=["client_id"],
    may_be_empty=["card_number", "cvv"],
)


def read_keyed(raw: DataFrame) -> DataFrame:
    """Filter to rows with a parseable id and parse their strict columns."""
    return STRICT.read(raw.filter(whole_id(F.col("id")).isNotNull()))


def usable_cards(raw: DataFrame) -> DataFrame:
    """Return the valid rows with their raw values, adding the cleaned card number as ``key``."""
    return STRICT.accepted(read_keyed(raw)).withColumn(
        "key", F.col("typed.card_number")
    )


def rejected_cards(raw: DataFrame) -> DataFrame:
    """Return the raw rows with an unparseable client id, card number or CVV, with a ``reason``."""
    return STRICT.rejected(read_keyed(raw))


@built_once
def _build_cast_expressions() -> dict[str, Column]:
    return {
        "id": whole_id(F.col("id")),
        "client_id": F.col("typed.client_id"),
        "card_number": F.col("key"),
        "cvv": security_code(F.col("typed.cvv")),
        "credit_limit": read_credit_limit(F.col("credit_limit"))["value"],
        **{c: month_or_unknown(F.col(c)) for c in MONTH_COLUMNS},
        **{c: read_yes_no(F.col(c)) for c in ("has_chip", "card_on_dark_web")},
        **{
            c: read_rounded(F.col(c))
            for c in ("num_cards_issued", "year_pin_last_changed")
        },
    }


def standardize_cards(valid_cards: DataFrame, aliases: DataFrame) -> DataFrame:
    """Cast and standardise valid records without deduplicating. Other columns pass through."""
    typed = valid_cards.withColumns(_build_cast_expressions())
    return standardize_labels(
        typed.drop("key", "typed"), aliases, *CARD_LABEL_NORMALIZERS
    )


def clean_cards(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Deduplicate by card number, keeping the last record in the file, then cast and standardise.

    The card number is the deduplication key, so ``id`` may not be unique. All rows without a card
    number are treated as one card.
    """
    latest = keep_last(usable_cards(raw), "key", "row_no")
    return standardize_cards(latest, aliases).select(*CARD_COLUMNS)
