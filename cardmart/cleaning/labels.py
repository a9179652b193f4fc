"""Mapping of inconsistently spelled labels to canonical values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions.text import collapse_spaces, remove_spaces, strip

UNKNOWN = "Unknown"

# The whitespace normaliser applied to each label column before the alias lookup.
USER_LABEL_NORMALIZERS = {
    "employment_status": strip,
    "education_level": collapse_spaces,
}
CARD_LABEL_NORMALIZERS = {
    "card_brand": remove_spaces,
    "card_type": remove_spaces,
    "issuer_bank_name": strip,
    "issuer_bank_state": strip,
    "issuer_bank_type": strip,
    "issuer_risk_rating": strip,
}
LABEL_NORMALIZERS = USER_LABEL_NORMALIZERS | CARD_LABEL_NORMALIZERS
DEFAULT_TO_UNKNOWN_FIELDS = ("card_brand", "card_type")


def standardize_labels(df: DataFrame, aliases: DataFrame, *fields: str) -> DataFrame:
    """Normalise the whitespace of each field, then map known aliases to their canonical labels.

    Aliases must match the entire value exactly and are not resolved recursively. Unmatched values
    are kept.
    """
    # With one row per spelling, every field joins the same relation, so Spark broadcasts it once.
    label_map = F.map_from_entries(F.collect_set(F.struct("field", "label")))
    alias_lookup = aliases.groupBy(F.col("spelling").alias("_spelling")).agg(
        label_map.alias("_labels")
    )
    for field in fields:
        normalized = df.withColumn(field, LABEL_NORMALIZERS[field](F.col(field)))
        joined = normalized.join(
            alias_lookup, F.col(field) == F.col("_spelling"), "left"
        )
        label = F.coalesce(
            F.try_element_at("_labels", F.lit(field)),
            field,
            get_default_label(F.lit(field)),
        )
        df = joined.withColumn(field, label).drop("_spelling", "_labels")
    return df


def get_default_label(field: Column) -> Column:
    """Return the label that replaces nulls in the named field, or null if it has no default."""
    return F.when(field.isin(*DEFAULT_TO_UNKNOWN_FIELDS), UNKNOWN)
