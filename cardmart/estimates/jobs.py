"""Approximate aggregation and sampling jobs."""

from pyspark.sql import DataFrame, SparkSession

from cardmart.estimates import sampling, sketches
from cardmart.plans.workspace import Workspace


def approx_active_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store HyperLogLog customer sketches per category and month, and roll them up by period."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    sketch_table = workspace.warehouse.table("summaries.monthly_customers")
    sketch_table.replace(
        sketches.build_monthly_customer_sketches(workspace.transactions)
    )
    return sketches.active_customers(sketch_table.read())


def approx_amount_percentiles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute purchase amount percentiles per category and channel."""
    return sketches.compute_amount_percentiles(
        Workspace(spark, source_dir, warehouse_dir).transactions
    )


def heavy_hitter_merchants(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the merchants that account for a large share of each year's transactions."""
    return sketches.find_heavy_hitter_merchants(
        Workspace(spark, source_dir, warehouse_dir).transactions
    )


def audit_sample(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible one-percent sample of payments, stratified by month and channel."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return sampling.draw_audit_sample(
        workspace.payments("ts", "amount", "use_chip"), seed
    )
