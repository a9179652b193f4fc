"""Analytics jobs for the finance, customer and merchant teams."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardmart import tables
from cardmart.analytics import baskets, cards, customers, merchants, revenue
from cardmart.marts.customers import compute_lifetime_value
from cardmart.plans.workspace import Workspace


def finance_rollup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report revenue by month, quarter, year and in total, per channel and across all channels."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return revenue.finance_rollup(workspace.facts, workspace.customers)


def daily_revenue_trend(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a gap-filled daily series per category with rolling and year-to-date totals."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return revenue.daily_revenue_trend(workspace.facts, workspace.categories)


def revenue_bridge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Break down each category's year-over-year growth by new, lost and retained customers."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return revenue.revenue_bridge(workspace.facts, workspace.categories)


def top_merchants_by_state(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank the top ten merchants by net revenue for each state and year."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return merchants.top_merchants_by_state(workspace.facts, workspace.merchants)


def category_concentration(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure the merchant concentration of each category's yearly revenue."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return merchants.category_concentration(workspace.facts, workspace.categories)


def error_type_breakdown(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split comma-separated errors into individual error types and count each by channel."""
    return merchants.error_type_breakdown(
        Workspace(spark, source_dir, warehouse_dir).transactions
    )


def issuer_exposure(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate card counts, limits and spend by issuing bank and risk rating."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return cards.issuer_exposure(workspace.transactions, workspace.cards)


def card_utilization(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each credit card's monthly spending with its limit."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return cards.card_utilization(
        workspace.transactions, workspace.table(tables.DIM_CARD)
    )


def active_cards_distribution(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Report the distribution of customers by number of active cards."""
    workspace = Workspace(spark, source_dir, warehouse_dir, as_of)
    return cards.active_cards_distribution(
        workspace.transactions, workspace.customers, workspace.cards, workspace.as_of
    )


def demographic_spend_cube(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Compare customer lifetime value across age bands, employment and education."""
    workspace = Workspace(spark, source_dir, warehouse_dir, as_of)
    return customers.demographic_spend_cube(_get_customer_ltv(workspace))


def customer_rfm(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    workspace = Workspace(spark, source_dir, warehouse_dir, as_of)
    return customers.customer_rfm(_get_customer_ltv(workspace), workspace.as_of)


def cohort_retention(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report retention for each monthly cohort of new customers."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return customers.cohort_retention(workspace.payments("ts", "client_id", "amount"))


def category_association_rules(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Mine association rules for merchant categories that customers use in the same month."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return baskets.mine_category_association_rules(workspace.transactions)


def _get_customer_ltv(workspace: Workspace) -> DataFrame:
    """Read the stored ``customer_ltv`` mart, or compute it without building the star schema."""
    if workspace.holds("marts.customer_ltv"):
        return workspace.table("marts.customer_ltv")
    facts = workspace.facts.withColumnRenamed("client_id", "customer_id")
    return compute_lifetime_value(facts, workspace.customers, on="customer_id")
