"""Cleaning rules for the customer source file."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.cleaning.labels import USER_LABEL_NORMALIZERS, standardize_labels
from cardmart.cleaning.money_fields import read_income
from cardmart.functions.binding import built_once
from cardmart.functions.parsing import (
    is_between,
    read_decimal,
    read_id,
    read_rounded,
    read_truncated,
)
from cardmart.functions.text import soften_capitals, strip
from cardmart.operators.screening import StrictColumns
from cardmart.operators.survivors import keep_last
from cardmart.schemas import USER_COLUMNS

STRICT = StrictColumns({"id": read_id})
MONEY_COLUMNS = ("per_capita_income", "yearly_income", "total_debt")
CREDIT_SCORE_RANGE = (300, 850)


def age(birth_year: Column, birth_month: Column, as_of: dt.date) -> Column:
    """Compute age in years, treating the 1st of the month as the birthday; null on null input."""
    years = (
        as_of.year - birth_year.cast("bigint") - (birth_month > as_of.month).cast("int")
    )
    return years.try_cast("int")


def credit_score(text: Column) -> Column:
    """Parse and round a credit score; null if it is unparseable or out of range."""
    return F.when(is_between(text, *CREDIT_SCORE_RANGE), read_rounded(text))


def card_count(text: Column) -> Column:
    """Parse and truncate a card count; 0 if it is missing, unparseable or negative."""
    return F.greatest(read_truncated(text).try_cast("int"), F.lit(0))


def read_keyed(raw: DataFrame) -> DataFrame:
    """Drop rows with a null id and parse the strictly validated columns."""
    return STRICT.read(raw.filter(F.col("id").isNotNull()))


def usable_users(raw: DataFrame) -> DataFrame:
    """Return the raw rows with a valid id, adding the parsed id as ``key``."""
    return (
        STRICT.accepted(read_keyed(raw))
        .withColumn("key", F.col("typed.id"))
        .drop("typed")
    )


def rejected_users(raw: DataFrame) -> DataFrame:
    """Return the raw rows with a non-null but unparseable id, adding a rejection ``reason``."""
    return STRICT.rejected(read_keyed(raw))


@built_once
def _build_cast_expressions() -> dict[str, Column]:
    return {
        "id": F.col("key"),
        "gender": strip(F.col("gender")),
        "address": soften_capitals(F.col("address")),
        "credit_score": credit_score(F.col("credit_score")),
        "num_credit_cards": card_count(F.col("num_credit_cards")),
        **{
            c: read_rounded(F.col(c))
            for c in ("retirement_age", "birth_year", "birth_month")
        },
        **{c: read_decimal(F.col(c)) for c in ("latitude", "longitude")},
        **{c: read_income(F.col(c))["value"] for c in MONEY_COLUMNS},
    }


def standardize_users(
    valid_df: DataFrame, aliases: DataFrame, as_of: dt.date
) -> DataFrame:
    """Cast and standardize valid records without deduplicating. Other columns pass through.

    The stored age goes stale, so it is recomputed for the ``as_of`` date.
    """
    typed_df = valid_df.withColumns(_build_cast_expressions())
    with_age_df = typed_df.withColumn(
        "current_age", age(F.col("birth_year"), F.col("birth_month"), as_of)
    )
    return standardize_labels(with_age_df.drop("key"), aliases, *USER_LABEL_NORMALIZERS)


def clean_users(raw: DataFrame, aliases: DataFrame, as_of: dt.date) -> DataFrame:
    """Deduplicate by customer id, keeping the last record in the file, then cast and standardize."""
    latest_df = keep_last(usable_users(raw), "key", "row_no")
    return standardize_users(latest_df, aliases, as_of).select(*USER_COLUMNS)
