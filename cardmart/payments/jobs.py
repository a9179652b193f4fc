"""Jobs that run on the deduplicated payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.payments import outliers, refunds, sequences
from cardmart.plans.workspace import Workspace


def refund_matching(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match each refund to the purchase that it most likely reverses."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return refunds.refund_matching(
        workspace.payments("ts", "card_id", "amount", "merchant_id")
    )


def double_charges(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find purchases that were probably charged twice under different ids."""
    return sequences.double_charges(
        Workspace(spark, source_dir, warehouse_dir).payments()
    )


def failed_payment_recovery(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report per merchant the failed purchases recovered by a retry and the amount lost."""
    return sequences.failed_payment_recovery(
        Workspace(spark, source_dir, warehouse_dir).payments()
    )


def recurring_payments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Detect monthly subscriptions and whether each is active as of the latest transaction date."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    latest_date = workspace.transactions.agg(F.max("date")).scalar()
    return sequences.recurring_payments(workspace.payments(), today=latest_date)


def rapid_state_changes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag cards used in person in two states within an hour, an indicator of card cloning."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    payments = workspace.payments(
        "ts", "card_id", "amount", "use_chip", "merchant_state"
    )
    return sequences.rapid_state_changes(payments)


def trailing_spend_outliers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag purchases that are outliers relative to the customer's prior spending only."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return outliers.trailing_spend_outliers(
        workspace.payments("ts", "client_id", "amount")
    )


def clipped_spend_baselines(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute a spending baseline for each customer that is robust to large outliers."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return outliers.clipped_spend_baselines(workspace.payments("client_id", "amount"))
