"""Model training and batch inference jobs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardmart import tables
from cardmart.models import (
    anomalies,
    credit_limits,
    forecast,
    fraud,
    recommendations,
    rule_review,
    segments,
)
from cardmart.models.registry import load_model, save_model
from cardmart.plans.workspace import Workspace

# Models train on data before this date, so that later data is held out for evaluation.
DEFAULT_CUTOFF = dt.date(2024, 6, 1)


def fraud_scores(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: dt.date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train and save the fraud model, then score payments made on or after the cutoff."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    labels = workspace.sources.table("fraud_labels")
    features = fraud.build_fraud_features(workspace.payments(), workspace.cards)
    features = fraud.stage_labelled_or_new_payments(features, labels, since=cutoff)
    model = fraud.train(features, labels, before=cutoff)
    save_model(workspace.warehouse, "fraud", model)
    return fraud.score(load_model(workspace.warehouse, "fraud"), features, since=cutoff)


def transaction_anomaly_scores(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score payments for anomalies that the static suspicious-transaction rules miss."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return anomalies.score_transaction_anomalies(workspace.payments())


def customer_segments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by purchase frequency, amount and channel."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    payments = workspace.payments("client_id", "amount", "use_chip")
    return segments.segment_customers(payments, workspace.customers)


def merchant_recommendations(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: dt.date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Recommend ten new merchants to each customer based on purchase history."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return recommendations.recommend_merchants(workspace.payments(), before=cutoff)


def category_revenue_forecast(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Forecast each category's net revenue six months ahead from its trend and seasonality."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return forecast.category_revenue_forecast(workspace.facts, workspace.categories)


def credit_limit_estimates(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Impute credit limits that are null, zero or negative after cleaning."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    cards = workspace.table(tables.DIM_CARD)
    return credit_limits.estimate_credit_limits(cards, workspace.customers)


def suspicion_rule_review(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Evaluate the three static suspicious-transaction rules against the fraud labels."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    mart_name = "marts.suspicious_transactions"
    warehouse = workspace.stored(mart_name)
    return rule_review.suspicion_rule_review(
        warehouse.read(tables.FACT),
        warehouse.read(mart_name),
        workspace.sources.table("fraud_labels"),
    )
