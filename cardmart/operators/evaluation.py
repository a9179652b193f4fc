"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns that are evaluated exactly once per row, regardless of downstream use.

    Spark inlines a projected expression into every filter that references it, and compiles a long
    projection into a single method that the JVM optimises late or never. Wrapping each expression
    in a single-element generator avoids both. The trade-off is that unused columns are not pruned.
    """
    generators = (
        F.explode_outer(F.array(expr)).alias(name) for name, expr in columns.items()
    )
    return df.select("*", *generators)
