"""Measures shared by the marts.

Facts are pre-aggregated by surrogate key, and only the aggregate is joined to dimensions. This
avoids joining the fact table, and partial aggregation collapses a hot merchant key before any
shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.cleaning.transactions import NOT_APPLICABLE
from cardmart.functions.money import (
    to_cents,
    coalesce_zero,
    percent,
    ratio,
    total,
    sum_cents_as_dollars,
)
from cardmart.sources.scratch import stage

COUNT_COLUMNS = ("total_transactions", "refund_count", "purchase_count")
SUM_COLUMNS = ("gross_revenue", "net_revenue")


def summarize(
    facts: DataFrame, *keys: Column | str, **extra_aggregates: Column
) -> DataFrame:
    """Aggregate facts by ``keys`` into ``COUNT_COLUMNS``, ``SUM_COLUMNS`` and ``extra_aggregates``.

    A purchase is a non-refund transaction with a non-null amount. Refunds contribute 0 to gross
    revenue, so both sums are null only when every amount in the group is null.
    """
    amount = F.col("amount")
    is_refund = F.col("is_refund")
    return facts.groupBy(*keys).agg(
        F.count("*").alias("total_transactions"),
        F.count_if(is_refund).alias("refund_count"),
        F.count(F.when(~is_refund, amount)).alias("purchase_count"),
        sum_amount_where(~is_refund).alias("gross_revenue"),
        sum_cents_as_dollars(to_cents(amount)).alias("net_revenue"),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )


def roll_up(summary: DataFrame, *keys: Column | str) -> DataFrame:
    """Re-aggregate any ``COUNT_COLUMNS`` and ``SUM_COLUMNS`` in a summary to a coarser grain."""
    return summary.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in summary.columns if name in COUNT_COLUMNS),
        *(total(name).alias(name) for name in summary.columns if name in SUM_COLUMNS),
    )


def sum_amount_where(condition: Column) -> Column:
    """Sum the signed amounts of rows matching ``condition``. Other rows contribute 0."""
    return sum_cents_as_dollars(
        F.when(condition, to_cents(F.col("amount"))).otherwise(0)
    )


def refunded_amount() -> Column:
    """Return a summary's absolute refund amount, or 0 if there are no refunds."""
    return coalesce_zero(F.col("gross_revenue") - F.col("net_revenue"))


def average_purchase() -> Column:
    """Return a summary's mean purchase amount, or null if there are no purchases."""
    return ratio(F.col("gross_revenue"), F.col("purchase_count")).alias(
        "avg_transaction_amount"
    )


def percent_of_transactions(count_column: str) -> Column:
    """Return ``count_column`` as a percentage of ``total_transactions``."""
    return percent(F.col(count_column), F.col("total_transactions"))


def with_share_of_total(
    df: DataFrame, value_column: str, output_column: str
) -> DataFrame:
    """Add ``output_column`` with each row's percentage of the grand total of ``value_column``."""
    staged_df = stage(df)
    return staged_df.withColumn(
        output_column,
        percent(F.col(value_column), staged_df.agg(total(value_column)).scalar()),
    )


def prior_year_value(value_column: str, *keys: str) -> Column:
    """Return ``value_column`` for ``year`` - 1. Unlike ``lag``, it is null if that year is missing."""
    return F.max(value_column).over(
        Window.partitionBy(*keys).orderBy("year").rangeBetween(-1, -1)
    )


def filter_physical_merchants(merchants: DataFrame) -> DataFrame:
    """Filter the merchant dimension to merchants that have a state."""
    return merchants.filter(F.col("merchant_state") != NOT_APPLICABLE)


def with_category_name(categories: DataFrame) -> DataFrame:
    """Rename the category dimension's ``description`` to ``category``, the name used in reports."""
    return categories.withColumnRenamed("description", "category")
