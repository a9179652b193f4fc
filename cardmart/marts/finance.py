"""Finance marts. Revenue includes transactions with errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.calendar import month_name
from cardmart.marts.measures import (
    average_purchase,
    with_category_name,
    filter_physical_merchants,
    percent_of_transactions,
    refunded_amount,
    roll_up,
    summarize,
    with_share_of_total,
)

MONTH_KEYS = ("year", "month")


def finance_monthly(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Return revenue and refund rate for each month with at least one dated transaction."""
    return _build_monthly_report(
        roll_up(summarize(fact, "date_key").join(dates, "date_key"), *MONTH_KEYS)
    )


def finance_monthly_by_date(facts: DataFrame) -> DataFrame:
    """Compute ``finance_monthly`` from facts that have a ``date`` column."""
    dated_facts = facts.filter(F.col("date").isNotNull())
    return _build_monthly_report(
        summarize(
            dated_facts, F.year("date").alias("year"), F.month("date").alias("month")
        )
    )


def sum_monthly_reports(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two ``finance_monthly`` reports into one covering both sets of facts."""
    return _build_monthly_report(roll_up(left.unionByName(right), *MONTH_KEYS))


def _build_monthly_report(summary: DataFrame) -> DataFrame:
    return summary.select(
        *MONTH_KEYS,
        month_name(F.col("month")).alias("month_name"),
        "total_transactions",
        "gross_revenue",
        refunded_amount().alias("total_refund_amount"),
        "net_revenue",
        "refund_count",
        percent_of_transactions("refund_count").alias("refund_rate_pct"),
    )


def finance_by_state(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return revenue and share of net revenue by state.

    The state comes from the merchant dimension, not from the individual transaction.
    """
    merchant_summary = summarize(fact, "merchant_key").join(
        filter_physical_merchants(merchants), "merchant_key"
    )
    state_summary = roll_up(merchant_summary, "merchant_state").select(
        "merchant_state",
        "total_transactions",
        "gross_revenue",
        "net_revenue",
        "refund_count",
    )
    return with_share_of_total(state_summary, "net_revenue", "pct_of_total_revenue")


def finance_by_category(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Return spending per known MCC. Codes that share a description are reported separately."""
    summary = summarize(fact, "mcc_key").join(with_category_name(categories), "mcc_key")
    return summary.select(
        "mcc_code",
        "category",
        "total_transactions",
        "gross_revenue",
        "net_revenue",
        average_purchase(),
    )
