"""Daily close: finalize each business day's totals after a one-day grace period.

Stream time is the latest ``posted_at`` of any message, and messages must arrive in that order. Most
micro-batches only append their messages to the state for the open days. When stream time passes
midnight, the closing days are aggregated and any state needed only for them is evicted. The state
therefore holds about two days of messages, however long the stream runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardmart.cleaning.transactions import is_refund
from cardmart.functions.money import total_or_zero
from cardmart.incremental.change_feed import get_valid_messages
from cardmart.incremental.writes import append_new_rows, append_rows
from cardmart.sources.scratch import stage
from cardmart.sources.warehouse import Table
from cardmart.streaming.runtime import apply_batches

GRACE_DAYS = 1


def finalize_daily_totals(
    updates: DataFrame,
    table: Table,
    state_table: Table,
    late_table: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each day's per-merchant totals to ``table`` exactly once, when the day closes.

    An id counts toward a day if its last message before the cutoff is an upsert dated that day.
    An upsert posted after its own day has closed is written to ``late_table`` instead.
    """
    state_table.create_if_missing(_to_state_rows(get_valid_messages(updates)).schema)
    table.create_if_missing(_aggregate_daily_totals(state_table.read()).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Days are Unix epoch days. Each write records its progress, so retries are idempotent.
        close_through = batch_df.agg(F.max(_last_closed_day("posted_at"))).first()[0]
        if close_through is None:
            return
        messages = stage(get_valid_messages(batch_df))
        late_messages = messages.filter(
            F.unix_date("date") <= _last_closed_day("posted_at")
        )
        append_new_rows(
            late_table, late_messages.drop("is_deleted").distinct(), ["seq"]
        )
        if state_table.notes.get("batch") != batch_id:
            append_rows(state_table, _to_state_rows(messages), batch=batch_id)

        last_closed = table.notes.get("through")
        if last_closed is None or last_closed < close_through:
            table.append(
                _aggregate_daily_totals(
                    _select_countable_payments(
                        state_table.read(), last_closed, close_through
                    )
                ),
                through=close_through,
            )
        if state_table.notes.get("through") != (
            close_through := table.notes["through"]
        ):
            state_table.replace(
                _prune_state(state_table.read(), close_through),
                batch=batch_id,
                through=close_through,
            )

    return apply_batches(table, updates, process_batch, trigger_interval)


def _last_closed_day(posted_at: Column | str) -> Column:
    return F.unix_date(F.to_date(posted_at)) - 1 - GRACE_DAYS


def _to_state_rows(messages: DataFrame) -> DataFrame:
    """Project messages to the state schema.

    A message that cannot count toward any day gets a null payment and only supersedes earlier ones.
    """
    payment = F.struct(F.unix_date("date").alias("day"), "merchant_id", "amount")
    is_on_time = payment["day"] > _last_closed_day("posted_at")
    last_day = F.unix_date(F.greatest("date", F.to_date("posted_at"))).alias("last_day")
    return messages.select(
        "id", last_day, "posted_at", "seq", F.when(is_on_time, payment).alias("payment")
    )


def _latest_message() -> Column:
    return F.max(F.struct("posted_at", "seq", "payment")).alias("latest")


def _select_countable_payments(
    state: DataFrame, last_closed: int | None, close_through: int
) -> DataFrame:
    """Return the payments that count toward the days in (``last_closed``, ``close_through``]."""
    # Days close at midnight, so only an id's last message on each posting date affects the totals.
    latest_per_day = (
        state.groupBy("id", F.to_date("posted_at"))
        .agg(_latest_message())
        .select("id", "latest.*")
    )
    superseded_at = F.lead("posted_at").over(
        Window.partitionBy("id").orderBy("posted_at")
    )
    day = F.col("payment.day")
    is_current_at_close = F.coalesce(
        day <= _last_closed_day(superseded_at), F.lit(True)
    )
    is_closing = (
        day <= close_through
        if last_closed is None
        else day.between(last_closed + 1, close_through)
    )
    return latest_per_day.withColumn("counts", is_closing & is_current_at_close).filter(
        "counts"
    )


def _aggregate_daily_totals(countable_payments: DataFrame) -> DataFrame:
    payments = countable_payments.select(
        F.date_from_unix_date("payment.day").alias("business_date"), "payment.*"
    )
    return payments.groupBy("business_date", "merchant_id").agg(
        F.count("*").alias("total_transactions"),
        F.count_if(is_refund()).alias("refund_count"),
        total_or_zero("amount").alias("net_revenue"),
    )


def _prune_state(state: DataFrame, close_through: int) -> DataFrame:
    """Keep the latest message of each id that was posted, or ever dated, on a day still open.

    The message is retained even if it counts toward no day, because a message that it superseded
    may still be redelivered.
    """
    latest_per_id = state.groupBy("id").agg(
        F.max("last_day").alias("last_day"), _latest_message()
    )
    open_state = latest_per_id.filter(F.col("last_day") > close_through).select(
        "id", "last_day", "latest.*"
    )
    return open_state.withColumn(
        "payment", F.when(F.col("payment.day") > close_through, F.col("payment"))
    )
