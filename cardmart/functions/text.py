"""Whitespace and case normalization. Handles Unicode whitespace, such as tabs and no-break spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    # The lookbehind tries each inner whitespace run only once, which keeps matching linear.
    return F.regexp_replace(text, r"(?U)^\s++|(?<!\s)\s++\z", "")


def collapse_spaces(text: Column) -> Column:
    """Trim the string and collapse each inner run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def remove_spaces(text: Column) -> Column:
    """Remove all whitespace."""
    return F.regexp_replace(text, r"(?U)\s+", "")


def title_case(text: Column) -> Column:
    """Capitalize each run of letters, including after a hyphen, bracket, apostrophe or digit."""

    def capitalize(token: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"^\p{L}"), capitalized).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}++|\P{L}++"), 0)
    return F.array_join(F.transform(tokens, capitalize), "")


def soften_capitals(text: Column) -> Column:
    """Collapse whitespace and title-case uppercase words, preserving mixed case like ``McKay``."""

    def title_case_if_uppercase(word: Column) -> Column:
        is_uppercase = word.rlike(r"\p{Lu}") & ~word.rlike(r"\p{Ll}")
        return F.when(is_uppercase, title_case(word)).otherwise(word)

    return F.array_join(
        F.transform(F.split(collapse_spaces(text), " "), title_case_if_uppercase), " "
    )
