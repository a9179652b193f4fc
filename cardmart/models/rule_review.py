"""Evaluation of the static suspicious-transaction rules against fraud labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.money import percent
from cardmart.marts.customers import FLAG_REASONS
from cardmart.marts.measures import with_share_of_total
from cardmart.models.fraud import get_latest_labels

NOT_FLAGGED = "Not Flagged"


def suspicion_rule_review(
    fact: DataFrame, suspicious: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count reviewed and fraudulent payments per flag reason, including unflagged payments.

    A payment with several flagged fact rows counts once, under the highest-precedence rule matched.
    Fraud is overrepresented in reviews, so the rates apply only to reviewed payments.
    """
    reviewed = (
        fact.select("transaction_id")
        .distinct()
        .join(get_latest_labels(labels), "transaction_id")
    )
    precedence = F.array_position(F.lit(list(FLAG_REASONS)), F.col("flag_reason"))
    primary_flag = F.min_by("flag_reason", precedence).alias("flag")
    flags = suspicious.groupBy("transaction_id").agg(primary_flag)
    fraud_count = F.count_if("is_fraud")
    rule_metrics = (
        reviewed.join(flags, "transaction_id", "left")
        .groupBy(F.coalesce("flag", F.lit(NOT_FLAGGED)).alias("flag_reason"))
        .agg(
            F.count("*").alias("reviewed_count"),
            fraud_count.alias("fraud_count"),
            percent(fraud_count, F.count("*")).alias("fraud_rate_pct"),
        )
    )
    return with_share_of_total(rule_metrics, "fraud_count", "pct_of_all_fraud")
