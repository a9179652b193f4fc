"""Merchant marts. Locations come from the merchant dimension, not from individual transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.cleaning.transactions import has_error
from cardmart.functions.money import percent
from cardmart.marts.measures import (
    average_purchase,
    with_category_name,
    filter_physical_merchants,
    prior_year_value,
    percent_of_transactions,
    roll_up,
    summarize,
)
from cardmart.star.dimensions import LOCATION


def merchant_performance(
    fact: DataFrame, merchants: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return volume and revenue per merchant and category name. Unknown MCCs get a null category."""
    mcc_summary = summarize(fact, "merchant_key", "mcc_key")
    categorized_summary = mcc_summary.join(
        with_category_name(categories), "mcc_key", "left"
    )
    summary = roll_up(categorized_summary, "merchant_key", "category").join(
        merchants, "merchant_key"
    )
    return summary.select(
        "merchant_id",
        *LOCATION,
        "category",
        "total_transactions",
        "gross_revenue",
        "net_revenue",
        "refund_count",
        average_purchase(),
    )


def industry_growth(
    fact: DataFrame, categories: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return net revenue and year-over-year growth per known MCC and year.

    Growth is relative to the signed prior-year revenue, and partial years are not annualised.
    """
    yearly_summary = summarize(
        fact.join(dates.select("date_key", "year"), "date_key"), "mcc_key", "year"
    )
    prior_revenue = prior_year_value("net_revenue", "mcc_key")
    return yearly_summary.join(with_category_name(categories), "mcc_key").select(
        "mcc_code",
        "category",
        "year",
        "total_transactions",
        "net_revenue",
        prior_revenue.alias("prior_year_revenue"),
        percent(F.col("net_revenue") - prior_revenue, prior_revenue).alias(
            "yoy_growth_pct"
        ),
    )


def summarize_errors(facts: DataFrame, key: str) -> DataFrame:
    """Return the transaction count, error count and comma-separated distinct errors per ``key``."""
    # Pre-aggregate by error message so that collect_list only receives distinct values.
    counts_by_error = facts.groupBy(key, "errors").agg(F.count("*").alias("facts"))
    error_types = F.sort_array(F.collect_list(F.when(has_error(), F.col("errors"))))
    return counts_by_error.groupBy(key).agg(
        F.sum("facts").alias("total_transactions"),
        F.sum(F.when(has_error(), F.col("facts")).otherwise(0)).alias("error_count"),
        F.array_join(error_types, ", ").alias("error_types"),
    )


def merchant_errors(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return the error rate and error types for each merchant with a failed transaction."""
    error_summary = summarize_errors(fact, "merchant_key").filter(
        F.col("error_count") > 0
    )
    return error_summary.join(merchants, "merchant_key").select(
        "merchant_id",
        *LOCATION,
        "total_transactions",
        "error_count",
        percent_of_transactions("error_count").alias("error_rate_pct"),
        "error_types",
    )


def revenue_by_geography(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return revenue by state and city for merchants that have a state."""
    merchant_summary = summarize(fact, "merchant_key").join(
        filter_physical_merchants(merchants), "merchant_key"
    )
    return roll_up(merchant_summary, "merchant_state", "merchant_city").select(
        "merchant_state",
        "merchant_city",
        "total_transactions",
        "gross_revenue",
        "net_revenue",
        average_purchase(),
        "refund_count",
    )
