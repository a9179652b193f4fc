"""Exact quantiles that, unlike Spark's built-ins, avoid collecting a group's values in one task.

A ``histogram`` has one row per group and distinct value, with its frequency in ``count``. Null
values are not ranked, and null keys form their own groups.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.operators.joins import lookup_join
from cardmart.operators.ordering import add_running_columns
from cardmart.sources.scratch import stage


def summarize_with_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Compute each group's ``aggregates`` and ``median``, averaging two middle values if needed."""
    is_middle = F.col("_size").between(2 * F.col("_below"), 2 * F.col("_upto"))
    median = F.avg(F.when(is_middle, F.col(value_col))).cast("double").alias("median")
    return (
        _add_cumulative_counts(histogram, keys, value_col)
        .groupBy(*keys)
        .agg(*aggregates, median)
    )


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Compute each group's ``aggregates`` and named ``quantiles`` by the nearest-rank method."""
    percentiles = (
        F.min(
            F.when(F.col("_upto") >= quantile * F.col("_size"), F.col(value_col))
        ).alias(name)
        for name, quantile in quantiles.items()
    )
    return (
        _add_cumulative_counts(histogram, keys, value_col)
        .groupBy(*keys)
        .agg(*aggregates, *percentiles)
    )


def _add_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add cumulative counts ``_below`` (exclusive) and ``_upto`` (inclusive), and group ``_size``."""
    weight = F.when(F.col(value_col).isNotNull(), F.col("count")).otherwise(0)
    counts = stage(histogram).withColumn("_keys", F.struct(*keys))
    group_sizes = counts.groupBy("_keys").agg(F.sum(weight).alias("_size"))
    cumulative_df = add_running_columns(
        counts, keys, [value_col], sums={"_upto": weight}, stored=counts
    )
    return lookup_join(cumulative_df, group_sizes, "_keys").withColumn(
        "_below", F.col("_upto") - weight
    )
