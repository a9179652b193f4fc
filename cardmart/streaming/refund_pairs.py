"""Match full refunds to their purchases in a stream.

Either side may arrive first and arbitrarily late, so a stream-stream join would keep every purchase
in its state store, with each hot key in a single partition. Processed payments are instead stored
in a state table, partitioned by side and month and sorted by card. Each micro-batch reads only the
opposite side's partitions within the refund window, pruned to the batch's card id ranges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardmart.cleaning.transactions import timed_transactions
from cardmart.functions.calendar import (
    SECONDS_PER_DAY,
    months_spanned,
    to_epoch_seconds,
    floor_to_interval,
)
from cardmart.incremental.writes import (
    append_new_rows,
    append_rows,
    month_partition,
    get_partition_values,
)
from cardmart.operators.joins import key_range_filter
from cardmart.payments.refunds import ACCOUNT_KEYS, REFUND_WINDOW_SECONDS
from cardmart.sources.scratch import stage
from cardmart.sources.warehouse import Table
from cardmart.streaming.runtime import apply_batches

PAIR_SCHEMA = """
    purchase_id bigint, refund_id bigint, card_id bigint, merchant_id bigint, amount decimal(18,2),
    purchase_ts timestamp_ntz, refund_ts timestamp_ntz
"""


def pair_refunds(
    raw: DataFrame, table: Table, state_table: Table, every: str | None = None
) -> StreamingQuery:
    """Match purchases to full refunds within 60 days and append each pair exactly once."""
    payments = (
        timed_transactions(raw).select(*ACCOUNT_KEYS, "amount", "id", "ts").dropna()
    )
    state_table.create_if_missing(payments.schema, sorted_by=["card_id"])
    table.create_if_missing(StructType.fromDDL(PAIR_SCHEMA), sorted_by=["purchase_id"])

    def read_candidates(df: DataFrame) -> DataFrame:
        return state_table.read(_get_candidate_partitions(df)).filter(
            key_range_filter(df, "card_id")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        purchases = batch_df.filter("amount > 0")
        refunds = batch_df.filter("amount < 0")
        # Write pairs before updating state, so this batch's purchases are not rejoined as history.
        pairs = _join_purchases_to_refunds(
            purchases, read_candidates(purchases).unionByName(refunds)
        ).union(_join_purchases_to_refunds(read_candidates(refunds), refunds))
        append_new_rows(
            table, pairs.distinct(), pairs.columns, month_partition(F.col("refund_ts"))
        )
        if state_table.notes.get("batch") != batch_id:
            partition = _partition_label(F.col("amount"), F.col("ts"))
            append_rows(
                state_table, batch_df.filter("amount != 0"), partition, batch=batch_id
            )

    return apply_batches(table, payments, process_batch, every)


def _partition_label(amount: Column, timestamp: Column) -> Column:
    return F.concat(
        F.when(amount > 0, "purchases-").otherwise("refunds-"),
        month_partition(timestamp),
    )


def _get_candidate_partitions(payments: DataFrame) -> list[str]:
    """Return the partitions that may contain a match: later refunds or earlier purchases."""
    days = payments.select(
        F.col("ts").cast("date").alias("day"), F.sign("amount").alias("sign")
    )
    window_bound = F.date_add(
        "day", (F.col("sign") * (REFUND_WINDOW_SECONDS // SECONDS_PER_DAY)).cast("int")
    )
    window_months = months_spanned(
        F.least("day", window_bound), F.greatest("day", window_bound)
    )
    months = days.distinct().withColumn("month", F.explode(window_months))
    return get_partition_values(
        months, _partition_label(-F.col("sign"), F.col("month"))
    )


def _join_purchases_to_refunds(
    purchase_source: DataFrame, refund_source: DataFrame
) -> DataFrame:
    """Join the purchases in ``purchase_source`` to their full refunds in ``refund_source``.

    The join key includes a 60-day time bucket, so a refund joins only to nearby purchases in a long
    series of identical charges. Duplicates are dropped before the join to avoid fan-out, but only
    from the refunds and the few purchases that have a candidate refund.
    """
    amount = F.col("amount")
    time_bucket = floor_to_interval(
        to_epoch_seconds(F.col("ts")), REFUND_WINDOW_SECONDS
    )
    join_keys = [*ACCOUNT_KEYS, "amount", "period"]
    purchases = purchase_source.filter(amount > 0).withColumn("period", time_bucket)
    refunds = stage(
        refund_source.filter(amount < 0)
        .distinct()
        .withColumn("amount", -amount)
        .withColumn(
            "period",
            F.explode(F.array(time_bucket, time_bucket - REFUND_WINDOW_SECONDS)),
        )
    )
    matched_purchases = stage(
        purchases.join(refunds, join_keys, "left_semi")
    ).distinct()
    delay_seconds = to_epoch_seconds(F.col("refund_ts")) - to_epoch_seconds(
        F.col("purchase_ts")
    )
    return (
        _prefix_columns(matched_purchases, "purchase")
        .join(_prefix_columns(refunds, "refund").hint("merge"), join_keys)
        .filter(delay_seconds.between(0, REFUND_WINDOW_SECONDS))
        .select(
            "purchase_id",
            "refund_id",
            *ACCOUNT_KEYS,
            "amount",
            "purchase_ts",
            "refund_ts",
        )
    )


def _prefix_columns(payments: DataFrame, prefix: str) -> DataFrame:
    return payments.withColumnsRenamed({"id": f"{prefix}_id", "ts": f"{prefix}_ts"})
