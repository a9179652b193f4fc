"""Measure how cleaning changes values, and suggest new label aliases."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.cleaning.cards import standardize_cards, usable_cards
from cardmart.cleaning.transactions import clean_transactions
from cardmart.cleaning.users import standardize_users, usable_users
from cardmart.operators.reshape import aggregate_per_column, union_all
from cardmart.schemas import SOURCE_COLUMNS

# Fuzzy match tolerance: allow one edit per this many alphanumeric characters.
CHARACTERS_PER_EDIT = 3


def cleaning_impact(
    transactions: DataFrame,
    users: DataFrame,
    cards: DataFrame,
    aliases: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Count the values that cleaning keeps or changes in each column of the usable raw rows.

    A value is ``rewritten`` if its string form changes, ``emptied`` if it becomes null, and
    ``filled`` if it goes from null to non-null. A spike in any of these indicates source drift.
    """

    def add_raw_struct(raw_df: DataFrame) -> DataFrame:
        return raw_df.withColumn("raw", F.struct("*"))

    def build_metrics(column: str) -> Mapping[str, Column]:
        before = F.col("raw")[column]
        after = F.col(column).cast("string")
        return {
            "kept": F.count_if(before.eqNullSafe(after)),
            "rewritten": F.count_if(before != after),
            "emptied": F.count_if(before.isNotNull() & after.isNull()),
            "filled": F.count_if(before.isNull() & after.isNotNull()),
        }

    cleaned_by_source = {
        "transactions": clean_transactions(add_raw_struct(transactions), keep=["raw"]),
        "users": standardize_users(usable_users(add_raw_struct(users)), aliases, as_of),
        "cards": standardize_cards(usable_cards(add_raw_struct(cards)), aliases),
    }
    return union_all(
        aggregate_per_column(df, source, SOURCE_COLUMNS[source], build_metrics)
        for source, df in cleaned_by_source.items()
    )


def spelling_suggestions(spellings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Suggest a label for each unlisted value from ``label_spellings``, for manual review.

    Picks the label of the field's closest known spelling by case-insensitive Levenshtein distance
    over alphanumeric characters. Values with no close match are omitted.
    """

    def normalize(column: str) -> Column:
        return F.regexp_replace(F.lower(column), "[^a-z0-9]", "")

    unlisted = (
        spellings.filter(F.col("status") == "unlisted")
        .groupBy("field", F.col("label").alias("spelling"))
        .agg(F.sum("row_count").alias("row_count"))
    )
    normalized_forms = F.explode(
        F.array(normalize("spelling"), normalize("label"))
    ).alias("form")
    candidates = aliases.select(
        "field", normalized_forms, F.col("label").alias("suggested_label")
    ).distinct()
    scored_match = F.struct(
        F.levenshtein(normalize("spelling"), "form").alias("edits"), "suggested_label"
    )
    return (
        unlisted.join(candidates, "field")
        .groupBy(*unlisted.columns)
        .agg(F.min(scored_match).alias("match"))
        .select(*unlisted.columns, "match.suggested_label", "match.edits")
        .filter(F.col("edits") * CHARACTERS_PER_EDIT <= F.length(normalize("spelling")))
    )
