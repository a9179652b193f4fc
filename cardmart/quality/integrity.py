"""Integrity checks of transactions against the customer, card and merchant records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.calendar import parse_month_year, month_start
from cardmart.functions.money import coalesce_zero, total, total_or_zero
from cardmart.operators.joins import lookup_join
from cardmart.operators.ordering import nulls_last
from cardmart.operators.reshape import union_all
from cardmart.operators.survivors import frequency_sort_key
from cardmart.sources.scratch import stage
from cardmart.star.dimensions import LOCATION


def orphan_keys(
    transactions: DataFrame,
    customers: DataFrame,
    cards: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Return foreign keys with no matching dimension row. A null key counts as an orphan."""
    transaction_refs = transactions.unpivot(
        ["date", "amount"],
        [
            F.col("client_id").alias("transaction_customer"),
            F.col("card_id").alias("transaction_card"),
            F.col("mcc").alias("transaction_mcc"),
        ],
        "relation",
        "missing_id",
    )
    foreign_keys = union_all(
        [transaction_refs, _select_relation_ids("card_customer", cards, "client_id")]
    )
    dimension_keys = union_all(
        [
            _select_relation_ids("transaction_customer", customers, "customer_id"),
            _select_relation_ids("transaction_card", cards, "card_id"),
            _select_relation_ids("transaction_mcc", categories, "mcc_code"),
            _select_relation_ids("card_customer", customers, "customer_id"),
        ]
    )
    # Aggregate first so the join sees one row per key, regardless of skew. Stage the result, or
    # Spark would push the anti-join below the aggregation and sort every referencing row.
    key_stats = foreign_keys.groupBy("relation", "missing_id").agg(
        F.count("*").alias("row_count"),
        total("amount").alias("net_amount"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    # Force a sort-merge join: based on compressed source sizes, Spark would broadcast even
    # millions of dimension keys.
    dimension_keys = dimension_keys.distinct().hint("merge")
    return stage(key_stats).join(
        dimension_keys, ["relation", "missing_id"], "left_anti"
    )


def _select_relation_ids(relation: str, df: DataFrame, column: str) -> DataFrame:
    return df.select(
        F.lit(relation).alias("relation"), F.col(column).alias("missing_id")
    )


def merchant_location_conflicts(transactions: DataFrame) -> DataFrame:
    """For multi-location merchants, summarize transactions outside the most frequent location."""
    location_stats = (
        transactions.filter(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id", *LOCATION)
        .agg(F.count("*").alias("rows"), total_or_zero("amount").alias("net"))
    )
    location_struct = F.struct(*LOCATION, "rows", "net")
    merchants = location_stats.groupBy("merchant_id").agg(
        F.min_by(location_struct, frequency_sort_key("rows", LOCATION)).alias("chosen"),
        # Reversing the tie-breaker picks a different location if and only if there is a tie.
        F.max_by(location_struct, F.struct("rows", *nulls_last(*LOCATION))).alias(
            "rival"
        ),
        F.count("*").alias("location_count"),
        F.sum("rows").alias("total_transactions"),
        total("net").alias("net"),
    )
    return merchants.filter(F.col("location_count") > 1).select(
        "merchant_id",
        *(f"chosen.{name}" for name in LOCATION),
        "location_count",
        "total_transactions",
        (F.col("total_transactions") - F.col("chosen.rows")).alias(
            "elsewhere_transactions"
        ),
        coalesce_zero(F.col("net") - F.col("chosen.net")).alias("elsewhere_net"),
        (F.col("chosen") != F.col("rival")).alias("is_tied"),
    )


def card_usage_violations(payments: DataFrame, cards: DataFrame) -> DataFrame:
    """Return payments made with another customer's card or outside the card's valid months."""
    card_lookup = cards.select(
        "card_id",
        "card_key",
        F.col("client_id").alias("owner_id"),
        parse_month_year(F.col("acct_open_date")).alias("first_month"),
        parse_month_year(F.col("expires")).alias("last_month"),
    )
    month = month_start(F.col("ts"))
    flags = {
        "wrong_owner": F.col("client_id") != F.col("owner_id"),
        "after_expiry": month > F.col("last_month"),
        "before_opening": month < F.col("first_month"),
    }
    flagged_df = lookup_join(payments, card_lookup, "card_id").select(
        "transaction_id",
        "card_key",
        "client_id",
        "owner_id",
        "ts",
        "amount",
        *(flag.eqNullSafe(True).alias(name) for name, flag in flags.items()),
    )
    return flagged_df.filter(F.greatest(*flags))
