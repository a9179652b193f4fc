"""Deduplicated, timestamped payments: the input to sequence and fraud analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.operators.ordering import nulls_last

# Deduplication sort order: among rows with the same id, the one that sorts first is kept.
PAYMENT_COLUMNS = (
    "ts",
    "client_id",
    "card_id",
    "amount",
    "use_chip",
    "merchant_id",
    "merchant_city",
    "merchant_state",
    "zip",
    "mcc",
    "errors",
)


def dedup_transactions(transactions: DataFrame) -> DataFrame:
    """Keep one entire row per id, adding a ``copies`` count and a ``conflicting`` flag."""
    row = F.struct(*nulls_last(*PAYMENT_COLUMNS))
    deduplicated = transactions.groupBy(F.col("id").alias("transaction_id")).agg(
        F.min(row).alias("row"),
        F.count("*").alias("copies"),
        (F.min(F.xxhash64(row)) != F.max(F.xxhash64(row))).alias("conflicting"),
    )
    value_cols = (f"row.{name}" for name in PAYMENT_COLUMNS)
    return deduplicated.select("transaction_id", *value_cols, "copies", "conflicting")


def payments(
    transactions: DataFrame, columns: Sequence[str] = PAYMENT_COLUMNS
) -> DataFrame:
    """``transaction_id`` and the named columns of ``dedup_transactions``, at a lower cost.

    Columns that rank after the last one wanted cannot change the result, so they are not shuffled.
    """
    sort_cols = PAYMENT_COLUMNS[: max(map(PAYMENT_COLUMNS.index, columns)) + 1]
    deduplicated = transactions.groupBy(F.col("id").alias("transaction_id")).agg(
        F.min(F.struct(*nulls_last(*sort_cols))).alias("row")
    )
    return deduplicated.select("transaction_id", *(f"row.{name}" for name in columns))
