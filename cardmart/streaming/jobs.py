"""Streaming job entry points. Each job maintains one table in the warehouse's ``live`` layer."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardmart.marts.customers import compute_spend_baselines
from cardmart.plans.workspace import Workspace
from cardmart.sources.warehouse import Table
from cardmart.streaming import alerts, bursts, closing, ingest, refund_pairs, totals


def file_ingest(
    workspace: Workspace, lines: DataFrame, every: str | None = None
) -> DataFrame:
    """Ingest payment files as they arrive, cleaning and deduplicating their records."""
    table = workspace.warehouse.table("live.transactions")
    quarantine = workspace.warehouse.table("quarantine.live_transactions")
    return _await_result(table, ingest.ingest_files(lines, table, quarantine, every))


def finance_monthly(
    workspace: Workspace, raw: DataFrame, every: str | None = None
) -> DataFrame:
    """Incrementally update the monthly finance mart from a stream of raw transactions."""
    table = workspace.warehouse.table("live.finance_monthly")
    return _await_result(
        table, totals.maintain_finance_monthly(raw, workspace.cards, table, every)
    )


def customer_baselines(
    workspace: Workspace, raw: DataFrame, every: str | None = None
) -> DataFrame:
    """Maintain each customer's running spend, spending baseline and activity date range."""
    table = workspace.warehouse.table("live.customer_baselines")
    return _await_result(table, totals.maintain_customer_baselines(raw, table, every))


def merchant_totals(
    workspace: Workspace, updates: DataFrame, every: str | None = None
) -> DataFrame:
    """Maintain merchant totals from a change feed of payment inserts, updates and deletes."""
    history = workspace.changes.with_last_seq(workspace.transactions, "id")
    table_names = ("live.merchant_totals", "live.starting_rows", "live.corrections")
    table, *state_tables = map(workspace.warehouse.table, table_names)
    return _await_result(
        table,
        totals.maintain_merchant_totals(updates, history, table, *state_tables, every),
    )


def daily_close(
    workspace: Workspace, updates: DataFrame, every: str | None = None
) -> DataFrame:
    """Finalize daily merchant revenue after a one-day grace period and quarantine late payments."""
    table_names = ("live.daily_close", "live.open_days", "quarantine.late_payments")
    table, open_days, late_payments = map(workspace.warehouse.table, table_names)
    return _await_result(
        table,
        closing.finalize_daily_totals(updates, table, open_days, late_payments, every),
    )


def suspicious_alerts(
    workspace: Workspace, updates: DataFrame, every: str | None = None
) -> DataFrame:
    """Flag incoming payments using compromised cards and historical customer baselines."""
    customers = workspace.customers.withColumnRenamed("customer_id", "client_id")
    baselines = compute_spend_baselines(workspace.facts, "client_id").join(
        customers, "client_id", "left_semi"
    )
    table = workspace.warehouse.table("live.suspicious_alerts")
    query = alerts.emit_suspicious_alerts(
        updates, workspace.cards, baselines, table, every
    )
    return _await_result(table, query)


def merchant_error_rates(
    workspace: Workspace, raw: DataFrame, every: str | None = None
) -> DataFrame:
    """Monitor merchants for spikes in their payment error rate."""
    table = workspace.warehouse.table("live.merchant_error_rates")
    return _await_result(table, alerts.monitor_merchant_error_rates(raw, table, every))


def card_bursts(
    workspace: Workspace, raw: DataFrame, every: str | None = None
) -> DataFrame:
    """Detect bursts of payments on one card, as in card testing and fraud sprees."""
    table, slots = map(
        workspace.warehouse.table, ("live.card_bursts", "live.card_slots")
    )
    return _await_result(table, bursts.detect_card_bursts(raw, table, slots, every))


def full_refunds(
    workspace: Workspace, raw: DataFrame, every: str | None = None
) -> DataFrame:
    """Match full refunds to their purchases within the transaction stream."""
    table, state_table = map(
        workspace.warehouse.table, ("live.refund_pairs", "live.payments_seen")
    )
    return _await_result(
        table, refund_pairs.pair_refunds(raw, table, state_table, every)
    )


def _await_result(table: Table, query: StreamingQuery) -> DataFrame:
    """Wait for the query to terminate, then return the table's contents."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job and the name of the source table it consumes."""

    run: Callable[[Workspace, DataFrame, str | None], DataFrame]
    consumes: str


STREAMING_JOBS = {
    job.run.__name__: job
    for job in (
        StreamingJob(file_ingest, "transaction_lines"),
        StreamingJob(finance_monthly, "raw_transactions"),
        StreamingJob(customer_baselines, "raw_transactions"),
        StreamingJob(merchant_totals, "transaction_updates"),
        StreamingJob(suspicious_alerts, "transaction_updates"),
        StreamingJob(merchant_error_rates, "raw_transactions"),
        StreamingJob(card_bursts, "raw_transactions"),
        StreamingJob(full_refunds, "raw_transactions"),
        StreamingJob(daily_close, "transaction_updates"),
    )
}
