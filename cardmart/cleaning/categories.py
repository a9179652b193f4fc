"""Cleaning rules for the list of merchant category codes (MCC)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions.text import strip, title_case
from cardmart.operators.survivors import keep_first


def normalize_mcc_code(text: Column) -> Column:
    """Strip quotes, the ``MCC`` prefix and surrounding whitespace from a manually edited code."""
    return strip(F.regexp_replace(F.replace(text, F.lit('"')), "(?i)mcc", ""))


def category_code(text: Column) -> Column:
    """Parse the numeric code. Return null for trailer rows and any other non-digit value."""
    code = normalize_mcc_code(text)
    return F.when(code.rlike(r"^[0-9]++\z"), code.try_cast("bigint"))


def category_name(text: Column) -> Column:
    """Title-case a description, keeping a possessive ``'s`` lowercase when a space follows it."""
    return F.replace(title_case(strip(text)), F.lit("'S "), F.lit("'s "))


def usable_categories(raw: DataFrame) -> DataFrame:
    """Return the raw rows that have a valid code, adding the numeric code as ``key``."""
    return raw.withColumn("key", category_code(F.col("code"))).filter(
        F.col("key").isNotNull()
    )


def clean_mcc(raw: DataFrame) -> DataFrame:
    """Clean the categories and deduplicate by code, keeping the first record in the list."""
    return keep_first(usable_categories(raw), "key", "row_no").select(
        F.col("key").alias("code"),
        category_name(F.col("description")).alias("description"),
        "updated_by",
    )
