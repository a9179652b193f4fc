"""Fraud scoring model trained on labels from payment reviews."""

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.parsing import read_id
from cardmart.models.behaviour import (
    BEHAVIOUR_FEATURES,
    cast_to_categorical,
    add_behaviour_features,
)
from cardmart.operators.joins import lookup_join
from cardmart.sources.scratch import stage
from cardmart.star.dimensions import flag_leaked_cards

FEATURE_COLUMNS = (*BEHAVIOUR_FEATURES, "errors", "is_leaked")
# Feature hashing needs no vocabulary, so the model can score unseen error messages.
NUM_HASHED_FEATURES = 2**12
DEFAULT_SCORE = 0.5


def build_fraud_features(payments: DataFrame, cards: DataFrame) -> DataFrame:
    """Build the ``FEATURE_COLUMNS`` for each payment with a non-null timestamp."""
    behaviour_features = add_behaviour_features(payments.filter(F.isnotnull("ts")))
    enriched = lookup_join(
        behaviour_features,
        flag_leaked_cards(cards).filter("is_leaked"),
        "card_id",
        "left",
    )
    return cast_to_categorical(enriched, FEATURE_COLUMNS).select(
        "transaction_id", "ts", *FEATURE_COLUMNS
    )


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null label for each payment, breaking ties in favour of fraud."""
    valid_labels = labels.withColumn(
        "transaction_id", read_id(F.col("transaction_id"))
    ).dropna()
    latest_label = F.max(F.struct("reviewed_at", "is_fraud"))["is_fraud"].alias(
        "is_fraud"
    )
    return valid_labels.groupBy("transaction_id").agg(latest_label)


def stage_labelled_or_new_payments(
    features: DataFrame, labels: DataFrame, since: dt.date
) -> DataFrame:
    """Stage labelled payments for training and payments on or after ``since`` for scoring."""
    with_labels = lookup_join(
        features, get_latest_labels(labels), "transaction_id", "left"
    )
    is_labelled_or_new = F.isnotnull("is_fraud") | (F.col("ts").cast("date") >= since)
    return stage(with_labels.filter(is_labelled_or_new).drop("is_fraud"))


def train(features: DataFrame, labels: DataFrame, before: dt.date) -> PipelineModel:
    """Fit a logistic regression on payments made and reviewed prior to the ``before`` date.

    Unless the training data contains both classes, the pipeline omits the classifier and every
    payment gets ``DEFAULT_SCORE``.
    """
    training_labels = get_latest_labels(
        labels.filter(F.col("reviewed_at").cast("date") < before)
    )
    labelled = lookup_join(
        features.filter(F.col("ts").cast("date") < before),
        training_labels,
        "transaction_id",
    )
    # Aggregate payments with identical features and label into one weighted example, so the
    # optimiser iterates over a table that barely grows with the input.
    weighted_examples = stage(
        labelled.groupBy(
            *FEATURE_COLUMNS, F.col("is_fraud").cast("double").alias("label")
        ).count()
    )
    stages = [
        FeatureHasher(
            inputCols=FEATURE_COLUMNS,
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
    ]
    if weighted_examples.select("label").distinct().count() == 2:
        stages.append(LogisticRegression(weightCol="count", regParam=0.02, tol=1e-9))
    return Pipeline(stages=stages).fit(weighted_examples)


def score(model: PipelineModel, features: DataFrame, since: dt.date) -> DataFrame:
    """Predict the fraud probability of each payment made on or after ``since``."""
    predictions = model.transform(features.filter(F.col("ts").cast("date") >= since))
    has_classifier = "probability" in predictions.columns
    fraud_probability = (
        vector_to_array("probability")[1] if has_classifier else F.lit(DEFAULT_SCORE)
    )
    return predictions.select(
        "transaction_id", "ts", fraud_probability.alias("fraud_score")
    )
