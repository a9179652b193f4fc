"""Imputation of credit limits that are still missing after cleaning."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.marts.customers import CARD_TYPES
from cardmart.operators.joins import lookup_join
from cardmart.sources.scratch import stage

HOLD_OUT_ONE_IN = 5
OWNER_COLUMNS = (
    "yearly_income",
    "per_capita_income",
    "total_debt",
    "credit_score",
    "current_age",
)


def estimate_credit_limits(cards: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate every card's limit with a log-linear model of card type and owner attributes.

    ``split`` is ``missing`` for cards with a null or non-positive limit. Of the remaining cards,
    20% are held out as ``test`` for evaluation, and the model is fitted on the rest, marked
    ``train``.
    """
    credit_limit = F.col("credit_limit")
    split = (
        F.when(credit_limit.isNull() | (credit_limit <= 0), "missing")
        .when(F.col("card_key") % HOLD_OUT_ONE_IN == 0, "test")
        .otherwise("train")
    )
    owners = customers.select(F.col("customer_id").alias("client_id"), *OWNER_COLUMNS)
    features_df = stage(
        lookup_join(cards, owners, "client_id", "left").select(
            "card_key",
            credit_limit,
            split.alias("split"),
            _features().alias("features"),
        )
    ).withColumn("features", array_to_vector("features"))

    train_df = features_df.filter(F.col("split") == "train").withColumn(
        "label", F.log(credit_limit)
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    estimate = F.lit(None).cast("double")
    if min_label is not None:
        features_df = (
            LinearRegression(regParam=1e-4).fit(train_df).transform(features_df)
        )
        # Clip predictions to the training range so outlier owners do not get implausible limits.
        estimate = F.exp(
            F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
        )
    return features_df.select(
        "card_key", credit_limit, "split", estimate.alias("estimated_limit")
    )


def _features() -> Column:
    """Build the feature array: one-hot card type, log owner attributes and their null indicators."""
    card_type_indicators = [
        F.lower("card_type") == card_type.lower() for card_type in CARD_TYPES.values()
    ]
    log_features = [F.log(name) for name in OWNER_COLUMNS]
    features = [
        *card_type_indicators,
        *log_features,
        *(log_feature.isNull() for log_feature in log_features),
    ]
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )
