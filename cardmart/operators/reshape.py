"""Helpers for combining metrics from multiple tables or columns into one report."""

import functools
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def aggregate_per_column(
    df: DataFrame,
    table_name: str,
    columns: Iterable[str],
    build_metrics: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column, with the aggregates that ``build_metrics`` returns for its name.

    All columns are aggregated in a single pass, and each task shuffles only one row.
    """
    metric_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            *(
                aggregate.alias(name)
                for name, aggregate in build_metrics(column).items()
            ),
        )
        for column in columns
    ]
    metrics_df = df.agg(F.array(*metric_structs).alias("columns"))
    return metrics_df.select(F.lit(table_name).alias("table_name"), F.inline("columns"))
