"""Deduplication to one row per key.

These use aggregations rather than windows: partial aggregation reduces duplicates within each task
before the shuffle, so even a key with a billion duplicates causes no skew. Null keys form one group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.operators.ordering import nulls_last


def keep_last(df: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Return the row with the highest non-null ``order_by`` value for each key."""
    return _deduplicate_by_key(df, key, F.max_by(_non_key_struct(df, key), order_by))


def keep_first(df: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Return the row with the lowest non-null ``order_by`` value for each key."""
    return _deduplicate_by_key(df, key, F.min_by(_non_key_struct(df, key), order_by))


def get_most_frequent(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the most frequent combination of ``columns`` for each key.

    Ties go to the lowest values, with nulls last.
    """
    counts_df = df.groupBy(key, *columns).agg(F.count("*").alias("_rows"))
    modes_df = counts_df.groupBy(key).agg(
        F.min(frequency_sort_key("_rows", columns)).alias("_winner")
    )
    return modes_df.select(
        key, *(F.col("_winner")[name].alias(name) for name in columns)
    )


def frequency_sort_key(count_col: str, columns: Sequence[str]) -> Column:
    """Build the sort key for ``get_most_frequent``: descending count, then ``columns``, nulls last."""
    return F.struct((-F.col(count_col)).alias("rarity"), *nulls_last(*columns))


def _non_key_struct(df: DataFrame, key: str) -> Column:
    return F.struct(*(name for name in df.columns if name != key))


def _deduplicate_by_key(df: DataFrame, key: str, row_agg: Column) -> DataFrame:
    deduplicated_df = df.groupBy(key).agg(row_agg.alias("_row"))
    return deduplicated_df.select(key, "_row.*").select(*df.columns)
