"""Star schema integrity checks. Unlike a database, Parquet does not enforce constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.cleaning.transactions import is_refund
from cardmart.operators.reshape import union_all
from cardmart.star.fact import Dimensions


def check_star_constraints(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the number of ``violations`` per table and rule. All are zero for a valid schema."""
    dimension_specs = {
        "dim_date": (dimensions.dates, "date_key", "full_date"),
        "dim_customer": (dimensions.customers, "customer_key", "customer_id"),
        "dim_card": (dimensions.cards, "card_key", "card_number"),
        "dim_merchant": (dimensions.merchants, "merchant_key", "merchant_id"),
        "dim_mcc": (dimensions.categories, "mcc_key", "mcc_code"),
    }
    expected_days = F.datediff(F.max("full_date"), F.min("full_date")) + 1
    refund_mismatches = F.count_if(~F.col("is_refund").eqNullSafe(is_refund()))
    missing_days = expected_days - F.count_distinct("full_date")
    checks = [
        _build_check_result(
            "dim_date", "no day is missing", dimensions.dates, missing_days
        ),
        _build_check_result(
            "fact_transactions", "is_refund follows the amount", fact, refund_mismatches
        ),
        _check_gapless_keys("fact_transactions", fact, "transaction_key"),
    ]
    for name, (dimension, key, natural_key) in dimension_specs.items():
        duplicate_count = F.count("*") - F.count_distinct(F.struct(natural_key))
        orphaned_keys = (
            fact.groupBy(key).count().dropna().join(dimension, key, "left_anti")
        )
        checks += [
            _check_gapless_keys(name, dimension, key),
            _build_check_result(
                name, f"{natural_key} is unique", dimension, duplicate_count
            ),
            _build_check_result(
                "fact_transactions",
                f"{key} is in {name}",
                orphaned_keys,
                F.sum("count"),
            ),
        ]
    return union_all(checks)


def _check_gapless_keys(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Count the values in 1..N that are missing from ``key``, where N is the row count."""
    row_count = df.count()
    valid_key_count = F.count_distinct(
        F.when(F.col(key).between(1, row_count), F.col(key))
    )
    return _build_check_result(
        table_name, f"{key} runs from 1 without gaps", df, row_count - valid_key_count
    )


def _build_check_result(
    table_name: str, rule: str, df: DataFrame, violations: Column
) -> DataFrame:
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.coalesce(violations, F.lit(0)).alias("violations"),
    )
