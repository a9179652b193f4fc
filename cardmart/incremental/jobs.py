"""Jobs that apply change feeds and deliveries to the warehouse. Invalid rows go to ``quarantine``."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardmart import tables
from cardmart.cleaning.payments import PAYMENT_COLUMNS
from cardmart.cleaning.transactions import (
    get_accepted_records,
    get_quarantined_records,
    validate_delivery,
)
from cardmart.incremental import change_feed, customers, followers
from cardmart.incremental.restatement import restate_months
from cardmart.incremental.writes import append_new_rows
from cardmart.marts.catalog import MARTS
from cardmart.marts.finance import finance_monthly_by_date
from cardmart.plans.reports import compute_table_totals
from cardmart.plans.workspace import Workspace
from cardmart.sources.scratch import stage


def merge_transaction_updates(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the transactions table."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    _apply_change_feed(workspace, tables.TRANSACTIONS)
    return workspace.changes.with_last_seq(workspace.transactions, "id")


def restate_finance_monthly(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the change feed, refresh the monthly finance mart, and report which months changed."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    mart_name = "marts.finance_monthly"
    mart, cleaned = map(
        workspace.stored(tables.TRANSACTIONS).table, (mart_name, tables.TRANSACTIONS)
    )
    if not mart.exists():
        initial_mart = finance_monthly_by_date(workspace.facts)
        mart.replace(
            initial_mart,
            settings=workspace.settings(mart_name),
            basis=cleaned.notes["basis"],
        )
    _apply_change_feed(workspace, tables.TRANSACTIONS)
    return restate_months(mart, cleaned, workspace.cards, workspace.settings(mart_name))


def apply_updates_to_star(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Propagate the change feed to the fact table and all marts, preserving surrogate keys."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    _apply_change_feed(workspace, tables.FACT)
    facts = workspace.stored("marts").read(tables.FACT)
    return workspace.changes.with_last_seq(facts, "transaction_id")


def rebuild_with_updates(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the change feed, then rebuild the star schema and all marts from the corrected payments.

    Returns the control totals of the fact table and the marts. Surrogate keys are reassigned, which
    closes the gaps left by deleted payments, and merchant locations are recomputed.
    """
    workspace = Workspace(spark, source_dir, warehouse_dir)
    _apply_change_feed(workspace, tables.TRANSACTIONS)
    fact = workspace.warehouse.table(tables.FACT)
    is_fresh = workspace.holds(tables.FACT) and not followers.has_corrections(fact)
    dimensions_to_rebuild = () if is_fresh else (tables.DIM_DATE, tables.DIM_MERCHANT)
    target_tables = [tables.FACT, *(f"marts.{name}" for name in MARTS)]
    return compute_table_totals(
        workspace.stored(*target_tables, redo=dimensions_to_rebuild), target_tables
    )


def current_payment_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the delivery and the change feed, and return the unified payment history for analytics.

    Each row's ``origin`` is ``history``, ``delivery`` or ``update``.
    """
    workspace = Workspace(spark, source_dir, warehouse_dir)
    workspace.stored(tables.FACT, tables.PAYMENTS, "quarantine")
    for load_job in append_fact_delivery, apply_updates_to_star:
        load_job(spark, source_dir, str(workspace.warehouse.folder))
    return workspace.payments(*PAYMENT_COLUMNS, "origin")


def late_arrival_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure the arrival lag of payments and corrections, to help decide when a month is final."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return change_feed.late_arrival_report(
        workspace.sources.table("transaction_updates")
    )


def append_fact_delivery(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the delivered payment files to the star schema, preserving existing surrogate keys.

    Returns the appended fact rows.
    """
    workspace = Workspace(spark, source_dir, warehouse_dir)
    fact = workspace.warehouse.table(tables.FACT)
    # When resuming an interrupted run, any pending facts count as appended by this run.
    workspace.stored(
        tables.TRANSACTIONS if workspace.is_built(tables.FACT) else tables.FACT
    )
    max_key = followers.get_max_fact_key(fact)

    validated = stage(validate_delivery(workspace.sources.table("transaction_lines")))
    quarantine = workspace.warehouse.table("quarantine.deliveries")
    append_new_rows(
        quarantine, get_quarantined_records(validated), ["line_no", "file_name"]
    )
    workspace.changes.add_delivery(
        get_accepted_records(validated), workspace.transactions
    )
    return (
        workspace.stored(tables.FACT)
        .read(tables.FACT)
        .filter(f"transaction_key > {max_key}")
    )


def upsert_dim_customer(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Upsert new and changed records into the customer dimension, preserving its surrogate keys."""
    workspace = Workspace(spark, source_dir, warehouse_dir, as_of)
    warehouse = workspace.stored(tables.DIM_CUSTOMER)
    updates = workspace.sources.table("user_updates")
    quarantine = warehouse.table("quarantine.user_updates")
    append_new_rows(quarantine, customers.get_invalid_updates(updates), ["seq"])
    cleaned_updates = customers.clean_updates(
        updates, workspace.sources.aliases(), workspace.as_of
    )
    applied_updates = warehouse.table("transformation.applied_user_updates")
    return customers.upsert_customers(
        warehouse.table(tables.DIM_CUSTOMER), applied_updates, cleaned_updates
    )


def customer_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write every version of each customer profile with its validity period (SCD Type 2)."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    history = workspace.warehouse.table("curated.customer_history")
    history.replace(_history(workspace))
    return history.read()


def transactions_with_profile(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each payment to the customer's profile as of the payment timestamp."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    payments = workspace.payments("ts", "client_id", "amount")
    return customers.transactions_with_profile(payments, _history(workspace))


def _apply_change_feed(workspace: Workspace, target: str) -> None:
    """Append the feed to the change log, then refresh ``target`` and its upstream tables."""
    quarantine = workspace.stored(target).table("quarantine.transaction_updates")
    updates = workspace.sources.table("transaction_updates")
    append_new_rows(quarantine, change_feed.get_invalid_messages(updates), ["seq"])
    workspace.changes.add_messages(updates)
    workspace.stored(target)


def _history(workspace: Workspace) -> DataFrame:
    updates = workspace.sources.table("user_updates")
    aliases = workspace.sources.aliases()
    cleaned_updates = customers.clean_updates(updates, aliases, workspace.as_of)
    return customers.customer_history(workspace.table(tables.USERS), cleaned_updates)
