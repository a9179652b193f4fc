"""Star schema exports for downstream consumers. Neither export contains full card numbers."""

import hashlib
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.money import total
from cardmart.incremental.followers import get_changed_months
from cardmart.incremental.writes import (
    UNDATED_PARTITION,
    month_partition,
    get_partition_values,
)
from cardmart.operators.joins import key_range_filter
from cardmart.sources.warehouse import Table
from cardmart.star.dimensions import LOCATION
from cardmart.star.fact import DIMENSION_KEYS, Dimensions

PARTITION_COLUMNS = ("year", "month")
VISIBLE_DIGITS = 4


def denormalize_facts(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the attributes that reports filter on, one row per fact. Null keys yield nulls."""
    attributes_by_key = {
        "date_key": (dimensions.dates, ["full_date", *PARTITION_COLUMNS]),
        "customer_key": (dimensions.customers, ["customer_id"]),
        "card_key": (dimensions.cards, ["card_type"]),
        "merchant_key": (dimensions.merchants, ["merchant_id", *LOCATION]),
        "mcc_key": (dimensions.categories, [F.col("description").alias("category")]),
    }
    wide_df = facts
    for join_key, (dimension, columns) in attributes_by_key.items():
        wide_df = wide_df.join(dimension.select(join_key, *columns), join_key, "left")
    return wide_df.select(
        *facts.columns, *(name for name in wide_df.columns if name not in facts.columns)
    )


def update_export(
    export_table: Table, fact_table: Table, cleaned_table: Table, dimensions: Dimensions
) -> None:
    """Sync an export partitioned by ``year=/month=`` with the fact table.

    Only the months changed by deliveries and corrections are overwritten. If the fact table was
    rebuilt, which shifts surrogate keys, or a month no longer has any facts, the whole export is
    written to a new directory.
    """
    facts = fact_table.read()
    edition = fact_table.notes["edition"]
    wide_df = denormalize_facts(facts, dimensions)
    is_incremental = export_table.notes.get("fact_edition") == edition
    if is_incremental and (
        months := get_changed_months(cleaned_table, export_table.notes["basis"])
    ):
        changed_facts = read_facts_for_months(facts, dimensions, months).join(
            dimensions.dates, "date_key", "left"
        )
        if (
            is_incremental := get_partition_values(
                changed_facts, month_partition(F.col("full_date"))
            )
            == months
        ):
            republish_months(facts, dimensions, *export_table.paths(), months)
    (export_dir,) = (
        export_table.paths() if is_incremental else [export_table.new_data_folder()]
    )
    if not is_incremental:
        _partitioned_writer(wide_df).parquet(export_dir)
    export_table.attach(
        export_dir,
        wide_df.schema,
        fact_edition=edition,
        basis=fact_table.notes["basis"],
    )


def read_facts_for_months(
    facts: DataFrame, dimensions: Dimensions, months: Collection[str]
) -> DataFrame:
    """Return the facts for months such as ``2024-01`` or ``undated``, avoiding a full scan."""
    date_keys = dimensions.dates.filter(
        month_partition(F.col("full_date")).isin(months)
    ).select("date_key")
    dated_facts = facts.filter(key_range_filter(date_keys, "date_key")).join(
        date_keys, "date_key", "left_semi"
    )
    return facts.filter(
        F.isnull("date_key") & (UNDATED_PARTITION in months)
    ).unionByName(dated_facts)


def republish_months(
    facts: DataFrame, dimensions: Dimensions, export_dir: str, months: Collection[str]
) -> None:
    """Overwrite only the given month partitions of an export."""
    writer = _partitioned_writer(
        denormalize_facts(read_facts_for_months(facts, dimensions, months), dimensions)
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
        export_dir
    )


def _partitioned_writer(df: DataFrame) -> DataFrameWriter:
    return df.hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(
        *PARTITION_COLUMNS
    )


def describe_export(export_df: DataFrame) -> DataFrame:
    """Compute control totals for each partition of an export that has been read back."""
    is_complete = F.array_size(F.array_compact(F.array(*DIMENSION_KEYS))) == len(
        DIMENSION_KEYS
    )
    return export_df.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        total("amount").alias("net_amount"),
        F.count_if(is_complete).alias("complete_rows"),
    )


def mask_cards(cards: DataFrame, secret: bytes) -> DataFrame:
    """Return the card dimension with each number masked to its last digits, plus a keyed token.

    The token is the HMAC-SHA-256 of the number. Analysts can join on it across exports that use the
    same secret, but cannot test a guessed number against it.
    """
    if not secret:
        raise ValueError("Card tokens need a secret that is not empty")
    card_number = F.col("card_number")
    length = F.length("card_number")
    last_digits = F.right(
        card_number, F.when(length > VISIBLE_DIGITS, VISIBLE_DIGITS).otherwise(0)
    )
    return cards.select(
        "card_key",
        "card_id",
        "client_id",
        "card_brand",
        "card_type",
        "credit_limit",
        F.lpad(last_digits, length, "*").alias("masked_number"),
        _hmac_sha256(cards.sparkSession, secret, card_number).alias("card_token"),
    )


def _hmac_sha256(spark: SparkSession, secret: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of ``message``, as defined in RFC 2104."""
    block_size = hashlib.sha256().block_size
    key = (
        hashlib.sha256(secret).digest() if len(secret) > block_size else secret
    ).ljust(block_size, b"\0")
    padded_keys = [bytes(byte ^ pad for byte in key) for pad in (0x36, 0x5C)]
    # Pass the padded keys through a scalar subquery, because literals would leak into query plans
    # and event logs.
    keys_col = spark.createDataFrame([(padded_keys,)], "pads array<binary>").scalar()
    inner_hash = F.unhex(F.sha2(F.concat(keys_col[0], message.cast("binary")), 256))
    return F.sha2(F.concat(keys_col[1], inner_hash), 256)
