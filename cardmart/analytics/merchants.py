"""Merchant rankings, concentration and errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.cleaning.transactions import has_error
from cardmart.functions.money import percent, total, total_or_zero
from cardmart.marts.measures import filter_physical_merchants
from cardmart.operators.joins import lookup_join
from cardmart.operators.ordering import add_row_numbers, add_running_columns
from cardmart.sources.scratch import stage


def top_merchants_by_state(
    facts: DataFrame, merchants: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` merchants by revenue per state and year, with share and prior rank."""
    partition_cols = ["merchant_state", "year"]
    yearly = (
        facts.filter(F.col("date").isNotNull())
        .groupBy("merchant_id", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("total_transactions"),
            total_or_zero("amount").alias("net_revenue"),
        )
        .join(
            filter_physical_merchants(merchants).select(
                "merchant_id", "merchant_state"
            ),
            "merchant_id",
        )
    )
    ranked = stage(
        add_row_numbers(
            yearly, "position", [-F.col("net_revenue"), "merchant_id"], partition_cols
        )
    )
    state_totals = ranked.groupBy(*partition_cols).agg(
        total("net_revenue").alias("state_revenue")
    )
    prior_ranks = ranked.select(
        "merchant_id",
        (F.col("year") + 1).alias("year"),
        F.col("position").alias("prior_position"),
    )
    top_merchants = ranked.filter(F.col("position") <= top_n).join(
        state_totals, partition_cols
    )
    return top_merchants.join(prior_ranks, ["merchant_id", "year"], "left").select(
        *partition_cols,
        "position",
        "merchant_id",
        "total_transactions",
        "net_revenue",
        percent(F.col("net_revenue"), F.col("state_revenue")).alias("share_pct"),
        "prior_position",
    )


def category_concentration(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Measure the merchant concentration of yearly sales for each category in ``categories``.

    ``concentration`` is the Herfindahl index: the sum of the merchants' squared shares.
    """
    group_keys = ["mcc_code", "year"]
    revenue = F.col("revenue")
    gross = F.col("gross_revenue")
    sales = stage(
        facts.dropna(subset=["date", "merchant_id"])
        .filter(F.col("amount") > 0)
        .groupBy(
            F.col("mcc").alias("mcc_code"), F.year("date").alias("year"), "merchant_id"
        )
        .agg(total("amount").alias("revenue"))
        .join(categories, "mcc_code", "left_semi")
    )
    revenue_desc = [-revenue, "merchant_id"]
    ranked = add_running_columns(
        sales, group_keys, revenue_desc, sums={"so_far": revenue}
    )
    totals = sales.groupBy(*group_keys).agg(total(revenue).alias("gross_revenue"))

    share = revenue.cast("double") / gross.cast("double")
    preceding_revenue = (F.col("so_far") - revenue).cast("decimal(28,2)")
    return (
        lookup_join(ranked, totals, group_keys)
        .groupBy(*group_keys, gross)
        .agg(
            F.count("*").alias("merchant_count"),
            F.max(F.when(preceding_revenue == 0, F.col("merchant_id"))).alias(
                "top_merchant_id"
            ),
            F.max(share).alias("top_share"),
            F.sum(share * share).alias("concentration"),
            F.count_if(preceding_revenue * 100 < gross * 80).alias(
                "merchants_for_80_pct"
            ),
        )
    )


def error_type_breakdown(transactions: DataFrame) -> DataFrame:
    """Count transactions by error type and channel, after splitting comma-separated errors."""
    # Error-free rows only contribute to channel totals, so they aggregate to one row per channel.
    summary = stage(
        transactions.groupBy(
            F.col("use_chip").alias("channel"),
            "errors",
            F.when(has_error(), F.col("merchant_id")).alias("merchant_id"),
        ).agg(F.count("*").alias("rows"), total("amount").alias("net"))
    )
    channel_totals = summary.groupBy("channel").agg(F.sum("rows").alias("channel_rows"))
    error_types = F.transform(F.split("errors", ","), lambda token: F.trim(token))
    exploded = (
        summary.filter(has_error())
        .withColumn("types", F.array_distinct(F.array_remove(error_types, "")))
        .withColumn(
            "sole_rows", F.when(F.size("types") == 1, F.col("rows")).otherwise(0)
        )
        .withColumn("error_type", F.explode("types"))
    )
    breakdown = exploded.groupBy("error_type", "channel").agg(
        F.sum("rows").alias("transaction_count"),
        F.sum("sole_rows").alias("sole_count"),
        F.count_distinct("merchant_id").alias("merchant_count"),
        total_or_zero("net").alias("net_amount"),
    )
    error_rate = percent(F.col("transaction_count"), F.col("channel_rows")).alias(
        "rate_pct"
    )
    return breakdown.join(channel_totals, "channel").select(
        *breakdown.columns, error_rate
    )
