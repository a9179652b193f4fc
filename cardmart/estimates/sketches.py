"""Distinct customer counts, percentiles and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.operators.joins import lookup_join
from cardmart.operators.quantiles import exact_percentiles
from cardmart.sources.scratch import stage

# 2^14 registers: 16 kB per sketch at most, and a standard error of 0.8%.
CUSTOMER_SKETCH_PRECISION = 14

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_PER_MILLE = 5


def build_monthly_customer_sketches(transactions: DataFrame) -> DataFrame:
    """Build a transaction count and a mergeable HLL sketch of customers per category and month."""
    valid_df = transactions.dropna(subset=["date", "client_id", "mcc"])
    return valid_df.groupBy(
        "mcc", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(
        F.count("*").alias("transaction_count"),
        F.hll_sketch_agg("client_id", CUSTOMER_SKETCH_PRECISION).alias("customers"),
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per category by month, year and overall from monthly sketches."""
    grouping_sets = [["mcc", "year", "month"], ["mcc", "year"], ["mcc"]]
    rollup_df = sketches.groupingSets(grouping_sets, "mcc", "year", "month").agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )
    level = (
        F.when(F.isnull("year"), "total")
        .when(F.isnull("month"), "year")
        .otherwise("month")
    )
    return rollup_df.select("mcc", level.alias("level"), *rollup_df.columns[1:])


def compute_amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute the min, max and percentiles of purchase amounts per category and channel.

    Amounts are whole cents, so their histogram is far smaller than the input and gives exact ranks.
    """
    group_cols = ["mcc", "channel"]
    purchases_df = transactions.filter("amount >= 0").withColumnRenamed(
        "use_chip", "channel"
    )
    quantiles = {"min_amount": 0, **PERCENTILES, "max_amount": 1}
    purchase_count = F.sum("count").alias("purchase_count")
    return exact_percentiles(
        purchases_df.groupBy(*group_cols, "amount").count(),
        group_cols,
        "amount",
        quantiles,
        purchase_count,
    )


def find_heavy_hitter_merchants(transactions: DataFrame) -> DataFrame:
    """Find the merchants with at least 0.5% of a year's transactions.

    Partial aggregation before the shuffle makes exact counts no more expensive than a sketch.
    """
    transactions_df = transactions.select(
        F.year("date").alias("year"), "merchant_id"
    ).dropna()
    counts_df = stage(transactions_df.groupBy("year", "merchant_id").count())
    yearly_totals_df = counts_df.groupBy("year").agg(
        F.sum("count").alias("year_transactions")
    )
    return (
        lookup_join(counts_df, yearly_totals_df, "year")
        .filter(
            F.col("count") * 1000 >= F.col("year_transactions") * HEAVY_HITTER_PER_MILLE
        )
        .selectExpr(
            "year", "merchant_id", "year_transactions", "count AS approx_transactions"
        )
    )
