"""Unsupervised anomaly scoring for transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.models.behaviour import (
    BEHAVIOUR_FEATURES,
    cast_to_categorical,
    add_behaviour_features,
)
from cardmart.operators.ordering import add_row_numbers
from cardmart.sources.scratch import stage

FLAG_ONE_IN = 100


def score_transaction_anomalies(transactions: DataFrame) -> DataFrame:
    """Score each transaction by the rarity of its feature values and flag the top 1%.

    Uses the histogram-based outlier score (Goldstein and Dengel, 2012): the sum, over all features,
    of the negative log of the fraction of transactions with the same value.
    """
    features_df = stage(
        cast_to_categorical(
            add_behaviour_features(transactions), BEHAVIOUR_FEATURES
        ).select("transaction_id", *BEHAVIOUR_FEATURES)
    )
    row_count = features_df.count()
    histograms = stage(
        features_df.unpivot([], list(BEHAVIOUR_FEATURES), "trait", "value")
        .groupBy("trait", "value")
        .agg(F.log(row_count / F.count("*")).alias("rarity"))
    )
    for feature in BEHAVIOUR_FEATURES:
        feature_histogram = histograms.filter(F.col("trait") == feature).drop("trait")
        features_df = features_df.join(
            feature_histogram.toDF(feature, f"{feature}_rarity"), feature
        )
    anomaly_score = sum(F.col(f"{feature}_rarity") for feature in BEHAVIOUR_FEATURES)
    scores = features_df.select("transaction_id", anomaly_score.alias("anomaly_score"))
    return scores.withColumn(
        "is_flagged", _is_in_top_k(scores, -(-row_count // FLAG_ONE_IN))
    )


def _is_in_top_k(scores: DataFrame, k: int) -> Column:
    """Return a predicate matching exactly the top ``k`` scores, breaking ties by lowest id."""
    if k == 0:
        return F.lit(False)
    score = F.col("anomaly_score")
    # The quantile's error bound guarantees that the top k rows reach this lower bound, so only
    # rows at or above it are ranked.
    (lower_bound,) = scores.approxQuantile(
        "anomaly_score", [1 - 2 / FLAG_ONE_IN], 0.1 / FLAG_ONE_IN
    )
    ranked = add_row_numbers(
        scores.filter(score >= lower_bound), "place", [-score, "transaction_id"]
    )
    cutoff_row = ranked.filter(F.col("place") == k).first()
    return (score > cutoff_row.anomaly_score) | (
        (score == cutoff_row.anomaly_score)
        & (F.col("transaction_id") <= cutoff_row.transaction_id)
    )
