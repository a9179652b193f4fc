"""Stratified sampling for audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.calendar import month_start
from cardmart.operators.joins import lookup_join
from cardmart.operators.ordering import add_row_numbers
from cardmart.sources.scratch import stage


def draw_audit_sample(payments: DataFrame, seed: int, one_in: int = 100) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` payments per month and channel, with sampling weights.

    Payments are ranked by a hash of the seed and transaction id, and the lowest hashes are
    selected. The sample is therefore independent of row order and partitioning.
    """
    sample_hash = F.col("lot")
    stratum_size = F.col("stratum_size")
    sample_size = F.col("quota")
    stratum = F.struct(
        month_start(F.col("ts")).alias("month"), F.col("use_chip").alias("channel")
    )
    hash_expr = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "transaction_id"), 1)
    hashed_df = stage(
        payments.select(
            "transaction_id", "amount", stratum.alias("stratum"), hash_expr.alias("lot")
        )
    )

    # Pre-filtering at twice the sampling rate almost always leaves enough rows, so only those need
    # ranking. A stratum with too few rows under the threshold falls back to ranking all its rows.
    is_candidate = sample_hash <= min(2 * 2**63 // one_in, 2**63 - 1)
    stratum_stats_df = hashed_df.groupBy("stratum").agg(
        F.count("*").alias("stratum_size"),
        F.ceil(F.count("*") / one_in).alias("quota"),
        F.count_if(is_candidate).alias("low_lots"),
    )
    candidates_df = lookup_join(hashed_df, stratum_stats_df, "stratum").filter(
        is_candidate | (F.col("low_lots") < sample_size)
    )
    ranked_df = add_row_numbers(
        candidates_df, "place", ["lot", "transaction_id"], ["stratum"]
    )
    return ranked_df.filter(F.col("place") <= sample_size).select(
        "transaction_id",
        F.col("stratum.month").alias("month_start"),
        "stratum.channel",
        "amount",
        stratum_size,
        (stratum_size / sample_size).alias("weight"),
    )
