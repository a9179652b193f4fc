"""Change data capture (CDC) feed of payment inserts, updates and deletes.

For each id, the valid message with the highest ``seq`` wins, regardless of arrival order. Changed
rows store that sequence number in ``last_seq``. A delete leaves a tombstone (``is_deleted``), so
that an older, late-arriving message cannot restore the row.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.cleaning.transactions import (
    STRICT,
    clean_transactions,
    cleaned_values,
    transaction_timestamp,
)
from cardmart.functions.calendar import month_start
from cardmart.functions.money import total, total_or_zero
from cardmart.operators.joins import lookup_join, pruned_semi_join
from cardmart.operators.quantiles import summarize_with_median
from cardmart.operators.survivors import keep_last
from cardmart.sources.scratch import stage

UPSERT = "upsert"
DELETE = "delete"


@dataclass(frozen=True)
class ChangeSet:
    """The net effect of a batch of CDC messages: rows to remove, and one row per id to add."""

    removed: DataFrame
    added: DataFrame


def get_invalid_messages(updates: DataFrame) -> DataFrame:
    """Return the distinct invalid messages in raw form, with a rejection ``reason``."""
    validated_df = (
        STRICT.read(updates).withColumn("reason", _invalid_reason()).drop("typed")
    )
    return validated_df.filter(F.col("reason").isNotNull()).distinct()


def _invalid_reason() -> Column:
    change_type = F.col("change_type")
    return (
        F.when(
            ~change_type.isin(UPSERT, DELETE).eqNullSafe(True), "unknown_change_type"
        )
        .when(F.col("id").isNull(), "missing_id")
        .when((change_type == UPSERT) | STRICT.is_bad("id"), STRICT.reason())
    )


def clean_upserts(updates: DataFrame) -> DataFrame:
    """Clean the parseable upserts, keeping ``seq`` and ``posted_at``. Does not deduplicate."""
    upserts_df = updates.filter(F.col("change_type") == UPSERT)
    return clean_transactions(upserts_df, keep=["seq", "posted_at"])


def get_valid_messages(updates: DataFrame) -> DataFrame:
    """Return the valid messages, cleaned. For deletes, all payload columns but ``id`` are null."""
    is_deleted = F.col("change_type") == DELETE
    payload_cols = [
        expr if name == "id" else F.when(~is_deleted, expr).alias(name)
        for name, expr in {**cleaned_values(), "ts": transaction_timestamp()}.items()
    ]
    valid_df = STRICT.read(updates).filter(_invalid_reason().isNull())
    return valid_df.select(
        *payload_cols, "seq", "posted_at", is_deleted.alias("is_deleted")
    )


def get_latest_messages(updates: DataFrame) -> DataFrame:
    """Return the latest valid message for each id, with ``seq`` renamed to ``last_seq``."""
    messages_df = (
        get_valid_messages(updates)
        .drop("posted_at")
        .withColumnRenamed("seq", "last_seq")
    )
    return keep_last(messages_df, "id", "last_seq")


def add_default_cdc_columns(transactions: DataFrame) -> DataFrame:
    """Add a null ``last_seq`` and a false ``is_deleted`` to cleaned transactions."""
    return transactions.withColumns(
        {"last_seq": F.lit(None).cast("bigint"), "is_deleted": F.lit(False)}
    )


def build_change_set(target_df: DataFrame, updates: DataFrame) -> ChangeSet:
    """Compute the changes that ``updates`` make to ``target_df``.

    An id's current rows are those with its highest ``last_seq``. ``target_df`` is searched only for
    the ids in ``updates``. It needs only ``id``, ``last_seq`` and any columns that the caller wants
    in the removed rows.
    """
    latest_df = stage(get_latest_messages(updates))
    existing_df = pruned_semi_join(target_df, latest_df, ["id"])
    applied_seq_df = existing_df.groupBy("id").agg(
        F.max("last_seq").alias("applied_seq")
    )
    is_newer = F.isnull("applied_seq") | (F.col("last_seq") > F.col("applied_seq"))
    added_df = stage(
        lookup_join(latest_df, applied_seq_df, "id", "left").filter(is_newer)
    )
    removed_df = existing_df.join(added_df.select("id", "applied_seq"), "id").filter(
        F.col("last_seq").eqNullSafe(F.col("applied_seq"))
    )
    return ChangeSet(removed_df.drop("applied_seq"), added_df.drop("applied_seq"))


def late_arrival_report(updates: DataFrame) -> DataFrame:
    """Summarize the lag between transaction date and posting date of upserts, per posting date."""
    posted_date = F.col("posted_date")
    lag = F.col("lag")
    count = F.col("count")
    messages_df = (
        clean_upserts(updates)
        .filter(F.col("date").isNotNull())
        .select(
            "seq",
            F.col("posted_at").cast("date").alias("posted_date"),
            "date",
            "amount",
        )
        .distinct()
    )
    histogram_df = messages_df.groupBy(
        posted_date, F.datediff(posted_date, "date").alias("lag")
    ).agg(F.count("*").alias("count"), total("amount").alias("amount"))
    in_past_month = F.date_sub(posted_date, lag) < month_start(posted_date)
    report_df = summarize_with_median(
        histogram_df,
        ["posted_date"],
        "lag",
        F.sum(count).alias("message_count"),
        F.sum(F.when(lag > 1, count).otherwise(0)).alias("late_count"),
        F.sum(F.when(in_past_month, count).otherwise(0)).alias("past_month_count"),
        total_or_zero(F.when(in_past_month, F.col("amount"))).alias(
            "past_month_amount"
        ),
        F.max(lag).alias("max_lag_days"),
    )
    return report_df.select(
        *report_df.columns[:-2],
        F.col("median").alias("median_lag_days"),
        "max_lag_days"
    )
