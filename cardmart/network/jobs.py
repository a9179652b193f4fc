"""Graph analytics jobs for customers, cards and merchants."""

from pyspark.sql import DataFrame, SparkSession

from cardmart.network import card_risk, communities, customer_links, similarity
from cardmart.plans.workspace import Workspace


def linked_customer_groups(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group customers connected through shared households or borrowed cards."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return customer_links.linked_customer_groups(
        workspace.transactions, workspace.customers, workspace.cards
    )


def dark_web_distance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each customer's shortest-path distance to the owner of a leaked card."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return customer_links.dark_web_distance(
        workspace.transactions, workspace.customers, workspace.cards
    )


def common_points_of_purchase(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Identify potentially breached merchants from the leaked cards used there."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return card_risk.common_points_of_purchase(workspace.transactions, workspace.cards)


def merchant_risk_propagation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Propagate risk from leaked cards through the graph to score card and merchant exposure."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return card_risk.merchant_risk_propagation(workspace.transactions, workspace.cards)


def similar_merchants(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find pairs of merchants that share much of their customer base."""
    return similarity.find_similar_merchants(
        Workspace(spark, source_dir, warehouse_dir).transactions
    )


def merchant_communities(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    min_gain: float = 0.005,
) -> DataFrame:
    """Detect communities of customers and merchants to identify local markets."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return communities.detect_merchant_communities(workspace.transactions, min_gain)
