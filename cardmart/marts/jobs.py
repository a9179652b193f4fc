"""Jobs that each rebuild one mart from the stored star schema and return it sorted."""

from pyspark.sql import DataFrame, SparkSession

from cardmart.marts.catalog import read_mart
from cardmart.plans.workspace import Workspace


def _publish(workspace: Workspace, mart_name: str) -> DataFrame:
    workspace.publish(f"marts.{mart_name}")
    return read_mart(workspace.warehouse, mart_name)


def finance_monthly(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish revenue and refund rate by month."""
    return _publish(Workspace(spark, source_dir, warehouse_dir), "finance_monthly")


def finance_by_state(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish revenue and share of revenue by merchant state."""
    return _publish(Workspace(spark, source_dir, warehouse_dir), "finance_by_state")


def finance_by_category(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish spending by merchant category."""
    return _publish(Workspace(spark, source_dir, warehouse_dir), "finance_by_category")


def customer_ltv(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish lifetime value, demographics and activity dates per customer."""
    return _publish(Workspace(spark, source_dir, warehouse_dir), "customer_ltv")


def customer_channel(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish online and in-store usage per customer."""
    return _publish(Workspace(spark, source_dir, warehouse_dir), "customer_channel")


def customer_cards(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish card counts, card types and credit limits per customer."""
    return _publish(Workspace(spark, source_dir, warehouse_dir), "customer_cards")


def suspicious_transactions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish transactions on leaked cards, with errors, or far above the customer's baseline."""
    return _publish(
        Workspace(spark, source_dir, warehouse_dir), "suspicious_transactions"
    )


def merchant_performance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish volume and revenue per merchant and category."""
    return _publish(Workspace(spark, source_dir, warehouse_dir), "merchant_performance")


def industry_growth(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish year-over-year revenue growth per merchant category."""
    return _publish(Workspace(spark, source_dir, warehouse_dir), "industry_growth")


def merchant_errors(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish error rates and error types for merchants with failed transactions."""
    return _publish(Workspace(spark, source_dir, warehouse_dir), "merchant_errors")


def revenue_by_geography(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish revenue by merchant state and city."""
    return _publish(Workspace(spark, source_dir, warehouse_dir), "revenue_by_geography")
