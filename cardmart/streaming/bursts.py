"""Detect bursts of payments on a single card.

Without a watermark, Spark's session windows must rewrite every session in every micro-batch.
Instead, incoming payments are aggregated per card and 15-minute slot and appended to a state table.
Each batch reads only the slots and bursts for its own cards near its own event times, and patches
the bursts that change.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardmart.cleaning.transactions import has_error, timed_transactions
from cardmart.functions.calendar import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    to_epoch_seconds,
    floor_to_interval,
)
from cardmart.functions.money import coalesce_zero, total_or_zero
from cardmart.incremental.writes import (
    append_rows,
    month_partition,
    get_partition_values,
)
from cardmart.operators.joins import (
    key_range_filter,
    pruned_semi_join,
    shuffle_if_large,
)
from cardmart.operators.reshape import union_all
from cardmart.sources.scratch import stage
from cardmart.sources.warehouse import Table
from cardmart.streaming.runtime import apply_batches

MAX_GAP_SECONDS = 15 * SECONDS_PER_MINUTE
MIN_BURST_ROWS = 4
MAX_BROADCAST_SLOTS = 50_000

BURST_KEY = ("card_id", "first_ts")


def detect_card_bursts(
    raw_stream: DataFrame,
    table: Table,
    slot_table: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain in ``table`` every session of four or more closely spaced payments on one card."""
    payment_spans = (
        timed_transactions(raw_stream)
        .dropna(subset=["ts", "card_id"])
        .select(
            "card_id",
            F.col("ts").alias("first_ts"),
            F.col("ts").alias("last_ts"),
            F.lit(1).cast("bigint").alias("transaction_count"),
            has_error().cast("bigint").alias("error_count"),
            coalesce_zero("amount").alias("net_amount"),
        )
    )
    table.create_if_missing(payment_spans.schema, sorted_by=["last_ts"])
    slot_table.create_if_missing(
        _aggregate_by_slot(payment_spans).schema, sorted_by=["slot"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_slots = stage(_aggregate_by_slot(batch_df))
        # Write the bursts first, so that the stored slots they use never include this batch.
        if table.notes.get("batch") != batch_id and not new_slots.isEmpty():
            changes = _compute_burst_changes(
                new_slots,
                _find_nearby_slots(slot_table, new_slots),
                _find_nearby_bursts(table, new_slots),
            )
            table.patch(changes, BURST_KEY, keep=F.isnotnull("last_ts"), batch=batch_id)
        if slot_table.notes.get("batch") != batch_id:
            append_rows(
                slot_table,
                new_slots,
                month_partition(F.col("first_ts")),
                batch=batch_id,
            )

    return apply_batches(table, payment_spans, process_batch, trigger_interval)


def _aggregate_by_slot(spans: DataFrame) -> DataFrame:
    """Aggregate spans by card and ``slot``.

    A slot is no longer than the session gap, so its payments always belong to one session. This
    bounds a card's span count by elapsed time, however many payments it makes.
    """
    slot = floor_to_interval(to_epoch_seconds(F.col("first_ts")), MAX_GAP_SECONDS)
    return _aggregate_spans(
        spans.withColumn("slot", slot), ["card_id", "slot"]
    ).withColumn("slot", slot)


def _gap_interval(num_gaps: Column | int) -> Column:
    return F.make_dt_interval(secs=F.lit(MAX_GAP_SECONDS)) * num_gaps


def _find_nearby_slots(slot_table: Table, new_slots: DataFrame) -> DataFrame:
    """Return the stored slots that a session too short to be a burst could link to the new ones.

    The range join is binned by card and day. Each new slot therefore appears once, or twice if it
    is close to midnight, and each stored slot is compared with little more than one day of slots.
    """
    margin_seconds = (MIN_BURST_ROWS - 1) * MAX_GAP_SECONDS
    slot = F.col("slot")
    bounds = (
        F.col("first_ts") + _gap_interval(num_gaps)
        for num_gaps in (1 - MIN_BURST_ROWS, MIN_BURST_ROWS - 1)
    )
    dates = new_slots.select(
        F.explode(F.array(*(bound.cast("date") for bound in bounds))).alias("date")
    )
    months = slot_table.parts().keys() & get_partition_values(
        dates.distinct(), month_partition(F.col("date"))
    )
    stored_slots = slot_table.read(sorted(months))
    if not months:
        return stored_slots

    day_bins = F.array_distinct(
        F.array(
            floor_to_interval(slot - margin_seconds, SECONDS_PER_DAY),
            floor_to_interval(slot + margin_seconds, SECONDS_PER_DAY),
        )
    )
    lookup_keys = new_slots.select("card_id", slot, F.explode(day_bins)).toDF(
        "new_card", "new_slot", "day"
    )
    join_condition = (
        (F.col("card_id") == F.col("new_card"))
        & (floor_to_interval(slot, SECONDS_PER_DAY) == F.col("day"))
        & (F.abs(slot - F.col("new_slot")) <= margin_seconds)
    )
    slots_in_range = stored_slots.filter(
        key_range_filter(new_slots, "slot", margin=margin_seconds)
    )
    nearby_slots = slots_in_range.join(
        shuffle_if_large(lookup_keys, MAX_BROADCAST_SLOTS), join_condition, "left_semi"
    )
    return _aggregate_by_slot(stage(nearby_slots))


def _find_nearby_bursts(table: Table, new_slots: DataFrame) -> DataFrame:
    """Return stored bursts for the new slots' cards, covering the ``_find_nearby_slots`` range."""
    margin = _gap_interval(MIN_BURST_ROWS)
    bounds = (F.min("first_ts") - margin, F.max("last_ts") + margin)
    bound_strings = new_slots.agg(*(bound.cast("string") for bound in bounds)).first()
    min_ts, max_ts = (F.lit(value).cast("timestamp_ntz") for value in bound_strings)
    bursts_in_range = table.read().filter(
        (F.col("last_ts") >= min_ts) & (F.col("first_ts") <= max_ts)
    )
    return pruned_semi_join(bursts_in_range, new_slots, ["card_id"])


def _compute_burst_changes(
    new_slots: DataFrame, stored_slots: DataFrame, stored_bursts: DataFrame
) -> DataFrame:
    """Return new and updated bursts, plus key-only tombstones for bursts merged into others."""
    stored_spans = union_all(
        [stored_bursts.withColumn("burst_end", F.col("last_ts")), stored_slots]
    )
    covered_until = F.max("burst_end").over(
        Window.partitionBy("card_id").orderBy("first_ts")
    )
    is_in_burst = F.isnull("burst_end") & (F.col("first_ts") <= covered_until)
    deduplicated_spans = stored_spans.withColumn("is_in_burst", is_in_burst).filter(
        "is_in_burst IS NOT TRUE"
    )
    sessions = _merge_spans(union_all([deduplicated_spans, new_slots]), ["card_id"])
    current_bursts = stage(
        sessions.filter(F.col("transaction_count") >= MIN_BURST_ROWS)
    )
    tombstones = stored_bursts.select(*BURST_KEY).join(
        current_bursts, list(BURST_KEY), "left_anti"
    )
    return union_all(
        [
            current_bursts.join(stored_bursts, current_bursts.columns, "left_anti"),
            tombstones,
        ]
    )


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sessionize each group, merging spans that overlap or are within the gap of each other."""
    window = Window.partitionBy(*keys).orderBy("first_ts", "last_ts")
    previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_session_id = spans.withColumn(
        "starts_anew",
        to_epoch_seconds(F.col("first_ts")) - to_epoch_seconds(previous_end)
        > MAX_GAP_SECONDS,
    ).withColumn("burst", F.count_if("starts_anew").over(window))
    return _aggregate_spans(with_session_id, [*keys, "burst"])


def _aggregate_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    aggregations = {
        "first_ts": F.min,
        "last_ts": F.max,
        "transaction_count": F.sum,
        "error_count": F.sum,
        "net_amount": total_or_zero,
    }
    aggregated_df = spans.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )
    return aggregated_df.select("card_id", *aggregations)
