"""Card portfolio reports: exposure, credit utilization and activity.

As in the fact table, each card dimension row matches every transaction with its ``card_id``.
Transactions are therefore aggregated by ``card_id`` before they are joined to the cards.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.calendar import parse_month_year, month_start
from cardmart.functions.money import percent, total, total_or_zero
from cardmart.marts.customers import CREDIT
from cardmart.operators.joins import lookup_join
from cardmart.operators.ordering import add_running_columns


def issuer_exposure(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Aggregate cards, limits and spend by issuer and risk rating, including dark web exposure."""
    spend_by_card = transactions.groupBy("card_id").agg(
        F.count("*").alias("facts"), total("amount").alias("spend")
    )
    on_dark_web = F.col("card_on_dark_web")
    cards_with_spend = lookup_join(cards, spend_by_card, "card_id", "left").fillna(
        {"facts": 0}
    )
    return cards_with_spend.groupBy("issuer_bank_name", "issuer_risk_rating").agg(
        F.count("*").alias("card_count"),
        F.count_distinct("client_id").alias("owner_count"),
        total_or_zero("credit_limit").alias("total_credit_limit"),
        F.sum("facts").alias("total_transactions"),
        total_or_zero("spend").alias("net_spend"),
        F.count_if(on_dark_web).alias("dark_web_cards"),
        total_or_zero(F.when(on_dark_web, F.col("credit_limit"))).alias(
            "dark_web_limit"
        ),
        total_or_zero(F.when(on_dark_web, F.col("spend"))).alias("dark_web_spend"),
    )


def card_utilization(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute each credit card's monthly net spend, utilization and first over-limit date."""
    credit_limit = F.col("credit_limit")
    credit_cards = cards.filter((F.col("card_type") == CREDIT) & (credit_limit > 0))
    daily_spend = (
        transactions.dropna(subset=["date", "amount"])
        .groupBy("card_id", "date")
        .agg(total("amount").alias("spend"))
        .join(credit_cards.select("card_id", "card_key", credit_limit), "card_id")
        .withColumn("month_start", month_start(F.col("date")))
    )
    # Leading with card_id lets the window and the aggregation reuse the join's partitioning.
    card_month_keys = ["card_id", "card_key", "month_start"]
    running_spend = F.sum("spend").over(
        Window.partitionBy(*card_month_keys).orderBy("date")
    )
    return (
        daily_spend.withColumn(
            "day_over", F.when(running_spend > credit_limit, F.col("date"))
        )
        .groupBy(*card_month_keys, credit_limit)
        .agg(
            total("spend").alias("net_spend"),
            percent(total("spend"), credit_limit).alias("utilization_pct"),
            F.min("day_over").alias("over_limit_date"),
        )
        .drop("card_id")
    )


def active_cards_distribution(
    transactions: DataFrame, customers: DataFrame, cards: DataFrame, as_of: dt.date
) -> DataFrame:
    """Compute the distribution of customers by number of active cards.

    A card is active if it is not known to have expired and was used in the year up to ``as_of``.
    """
    as_of_col = F.lit(as_of)
    recent = transactions.filter(
        F.col("date").between(F.add_months(as_of_col, -12) + 1, as_of_col)
    )
    has_expired = (
        parse_month_year(F.col("expires")) < month_start(as_of_col)
    ).eqNullSafe(True)
    active = lookup_join(
        cards.filter(~has_expired), recent.select("card_id").distinct(), "card_id"
    )
    card_counts = active.groupBy(F.col("client_id").alias("customer_id")).count()
    histogram = (
        customers.join(card_counts, "customer_id", "left")
        .groupBy(F.coalesce("count", F.lit(0)).alias("active_cards"))
        .agg(F.count("*").alias("customer_count"))
    )

    count = F.col("customer_count")
    cum_count = F.col("upto")
    total_count = F.col("everyone")
    cumulative = add_running_columns(
        histogram, [], ["active_cards"], sums={"upto": count}
    )
    return cumulative.withColumn(
        "everyone", cumulative.agg(F.sum(count)).scalar()
    ).select(
        "active_cards",
        count,
        percent(count, total_count).alias("customer_pct"),
        percent(cum_count, total_count).alias("cumulative_pct"),
        (
            (2 * (cum_count - count) < total_count) & (2 * cum_count >= total_count)
        ).alias("is_median"),
    )
