"""Strict parsing of individual CSV records.

Spark's CSV parser silently repairs stray and unclosed quotes, and by default cannot distinguish a
quoted empty field from a missing one. Loads that must be lossless, or must report malformed
records, need the stricter parsing in this module.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'


def is_well_formed(record: Column, num_fields: int | None = None) -> Column:
    """Check that a record is valid CSV, with ``num_fields`` fields if given. Ignores a trailing CR.

    A field is either free of quotes and line breaks, or fully quoted with inner quotes doubled.
    """
    quantifier = "*+" if num_fields is None else f"{{{num_fields - 1}}}"
    matches_pattern = record.rlike(
        rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}\r?\z"
    )
    if num_fields is None:
        return matches_pattern
    # Fast path: without quotes or line breaks, only the comma count matters. The position of an
    # appended sentinel field gives that count much faster than the regex.
    field_count_matches = (
        F.find_in_set(F.lit('"'), F.concat(record, F.lit(',"'))) == num_fields + 1
    )
    has_line_break = record.contains("\n") | _strip_trailing_cr(record).contains("\r")
    return F.when(record.contains('"') | has_line_break, matches_pattern).otherwise(
        field_count_matches
    )


def split_fields(record: Column) -> Column:
    """Split a well-formed record into an array of fields, preserving their quotes."""
    stripped = _strip_trailing_cr(record)
    quote_aware_fields = F.regexp_extract_all(
        F.concat(stripped, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(stripped, ",")
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. An empty unquoted field becomes null."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def _strip_trailing_cr(record: Column) -> Column:
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
