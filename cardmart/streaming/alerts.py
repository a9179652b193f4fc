"""Streaming alerts on incoming payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardmart.cleaning.transactions import has_error, timed_transactions
from cardmart.incremental.change_feed import clean_upserts
from cardmart.incremental.writes import append_new_rows
from cardmart.marts.customers import flag_reason
from cardmart.marts.measures import percent_of_transactions
from cardmart.operators.joins import pruned_semi_join
from cardmart.sources.scratch import stage
from cardmart.sources.warehouse import Table
from cardmart.star.dimensions import flag_leaked_cards
from cardmart.streaming.runtime import apply_batches, upsert_into

ERROR_WINDOW = "3 hours"
ERROR_WINDOW_SLIDE = "1 hour"
MIN_ERRORS = 3


def emit_suspicious_alerts(
    updates: DataFrame,
    cards: DataFrame,
    baselines: DataFrame,
    table: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append an alert for each upsert that matches a rule of the ``suspicious_transactions`` mart.

    ``baselines`` is the output of ``compute_spend_baselines``, keyed by ``client_id``. Baselines
    and cards are snapshotted when the query starts. A stream-static join would shuffle them in full
    for every micro-batch and could not split a skewed key, so they are staged sorted by id and each
    batch reads only the ranges it needs. Existing alerts are looked up by ``seq`` the same way.
    """
    upserts = clean_upserts(updates)
    leaked_cards = stage(
        stage(flag_leaked_cards(cards).filter("is_leaked")).orderBy("card_id")
    )
    thresholds = stage(
        stage(baselines.select("client_id", "mean", "ceiling")).orderBy("client_id")
    )
    table.create_if_missing(
        _build_alerts(upserts, leaked_cards, thresholds).schema, sorted_by=["seq"]
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        lookups = pruned_semi_join(
            leaked_cards, batch_df, ["card_id"]
        ), pruned_semi_join(thresholds, batch_df, ["client_id"])
        append_new_rows(table, _build_alerts(batch_df, *lookups).distinct(), ["seq"])

    return apply_batches(table, upserts, process_batch, trigger_interval)


def _build_alerts(
    upserts: DataFrame, leaked_cards: DataFrame, thresholds: DataFrame
) -> DataFrame:
    enriched_df = upserts.join(leaked_cards, "card_id", "left").join(
        thresholds, "client_id", "left"
    )
    return enriched_df.select(
        "seq",
        F.col("id").alias("transaction_id"),
        "client_id",
        "card_id",
        "amount",
        F.col("mean").alias("customer_avg_amount"),
        flag_reason(F.col("is_leaked")),
    ).filter(F.col("flag_reason").isNotNull())


def monitor_merchant_error_rates(
    raw_stream: DataFrame, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of three-hour windows in which a merchant's error rate is at least 50%.

    If late successful payments bring a window back below the threshold, its alert is deleted.
    """
    transactions = timed_transactions(raw_stream).dropna(subset=["ts", "merchant_id"])
    window_counts = transactions.groupBy(
        "merchant_id", F.window("ts", ERROR_WINDOW, ERROR_WINDOW_SLIDE)
    ).agg(
        F.count("*").alias("total_transactions"),
        F.count_if(has_error()).alias("error_count"),
    )
    # Error counts only increase, so a window below the minimum has no earlier alert to delete.
    candidates = window_counts.filter(F.col("error_count") >= MIN_ERRORS).select(
        "merchant_id",
        F.col("window.start").alias("window_start"),
        "total_transactions",
        "error_count",
        percent_of_transactions("error_count").alias("error_rate_pct"),
    )
    is_alert = 2 * F.col("error_count") >= F.col("total_transactions")
    return upsert_into(
        table,
        candidates,
        ["merchant_id", "window_start"],
        trigger_interval,
        keep=is_alert,
    )
