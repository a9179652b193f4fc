"""Behavioural features for fraud and anomaly scoring, comparing transactions with prior history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.cleaning.transactions import has_error
from cardmart.functions.calendar import to_epoch_seconds
from cardmart.operators.ordering import add_running_columns
from cardmart.sources.scratch import stage

# Categorical features with at most a few dozen values each. Null is its own category.
BEHAVIOUR_FEATURES = ("hour", "channel", "failed", "size", "relative_size", "pace")


def add_behaviour_features(transactions: DataFrame) -> DataFrame:
    """Add the ``BEHAVIOUR_FEATURES`` columns, none of which depends on later transactions.

    Three features are log-scale buckets: ``size`` for the amount, ``relative_size`` for its ratio
    to the customer's earlier amounts, and ``pace`` for the time since the card was last used.
    """
    amount = F.col("amount")
    magnitude = F.col("magnitude")
    order_by = ["ts", "transaction_id"]
    # Store magnitude as integer thousandths so that sums do not depend on partitioning.
    base_df = transactions.select(
        *order_by,
        "client_id",
        "card_id",
        "errors",
        F.col("use_chip").alias("channel"),
        (F.sign(amount) * F.ceil(F.log1p(F.abs(amount)))).cast("int").alias("size"),
        F.floor(F.log1p(F.abs(amount)) * 1000).alias("magnitude"),
    )
    # Stage only once: both passes below use this copy to detect skewed customer and card keys.
    base_df = stage(base_df)
    count_increment = (magnitude.isNotNull() & F.isnotnull("ts")).cast("int")
    sum_increment = F.coalesce(magnitude * count_increment, F.lit(0))
    running_sums = {"count": count_increment, "sum": sum_increment}
    customer_totals = add_running_columns(
        base_df, ["client_id"], order_by, running_sums, stored=base_df
    )
    prior_mean = F.try_divide(
        F.col("sum") - sum_increment, F.col("count") - count_increment
    )
    relative_size = F.when(
        F.isnotnull("client_id"), F.floor((magnitude - prior_mean) / 1000)
    )
    features_df = customer_totals.withColumn("relative_size", relative_size)
    features_df = features_df.drop("count", "sum", "magnitude")

    gap_seconds = to_epoch_seconds(F.col("ts")) - to_epoch_seconds(F.col("previous.ts"))
    return (
        add_running_columns(
            features_df, ["card_id"], order_by, previous=["ts"], stored=base_df
        )
        .withColumns(
            {
                "hour": F.hour("ts"),
                "failed": has_error(),
                "pace": F.when(F.isnotnull("card_id"), F.floor(F.log1p(gap_seconds))),
            }
        )
        .drop("previous")
    )


def cast_to_categorical(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Cast ``columns`` to strings, replacing nulls with ``none``."""
    return df.withColumns(
        {c: F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in columns}
    )
