"""Running totals by month, customer and merchant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardmart.cleaning.transactions import clean_transactions, has_error, is_refund
from cardmart.functions.money import total_or_zero
from cardmart.incremental.change_feed import build_change_set
from cardmart.incremental.writes import append_rows, upsert
from cardmart.marts.finance import (
    MONTH_KEYS,
    finance_monthly_by_date,
    sum_monthly_reports,
)
from cardmart.operators.baselines import moment_sums, with_baseline
from cardmart.operators.joins import pruned_semi_join
from cardmart.sources.scratch import stage
from cardmart.sources.warehouse import Table
from cardmart.star.fact import build_natural_key_facts, find_duplicate_card_ids
from cardmart.streaming.runtime import apply_batches, upsert_into

MERCHANT_COUNT_COLUMNS = ("total_transactions", "refund_count", "error_count")


def maintain_finance_monthly(
    raw: DataFrame, cards: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain ``finance_monthly`` in ``table`` from a stream of raw transactions.

    Cards are joined inside each micro-batch because a streaming join cannot split a skewed card id.
    The table itself stores the running totals and records the id of the last batch applied.
    """
    transactions = clean_transactions(raw).select("date", "card_id", "amount")
    duplicate_card_ids = find_duplicate_card_ids(cards)
    table.create_if_missing(
        finance_monthly_by_date(
            build_natural_key_facts(transactions, duplicate_card_ids)
        ).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.notes.get("batch") != batch_id:
            batch_totals = stage(
                finance_monthly_by_date(
                    build_natural_key_facts(batch_df, duplicate_card_ids)
                )
            )
            existing_totals = table.read().join(
                batch_totals, list(MONTH_KEYS), "left_semi"
            )
            upsert(
                table,
                sum_monthly_reports(existing_totals, batch_totals),
                MONTH_KEYS,
                batch=batch_id,
            )

    return apply_batches(table, transactions, process_batch, every)


def maintain_customer_baselines(
    raw: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain each customer's spend, baseline and activity date range."""
    amount = F.col("amount")
    purchase_amount = F.when(amount >= 0, amount)
    aggregates = (
        clean_transactions(raw)
        .filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.count("*").alias("total_transactions"),
            total_or_zero(purchase_amount).alias("lifetime_spend"),
            total_or_zero(F.when(is_refund(), -amount)).alias("total_refunded"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            *moment_sums(purchase_amount),
        )
    )
    customers = with_baseline(aggregates).select(
        "client_id",
        "total_transactions",
        F.col("n").alias("purchase_count"),
        "lifetime_spend",
        "total_refunded",
        F.col("mean").alias("mean_amount"),
        F.col("stddev").alias("stddev_amount"),
        "first_date",
        "last_date",
    )
    return upsert_into(table, customers, ["client_id"], every)


def merchant_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction, refund and error counts and net revenue by merchant."""
    return (
        transactions.filter(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("total_transactions"),
            F.count_if(is_refund()).alias("refund_count"),
            F.count_if(has_error()).alias("error_count"),
            total_or_zero("amount").alias("net_revenue"),
        )
    )


def maintain_merchant_totals(
    updates: DataFrame,
    history: DataFrame,
    table: Table,
    snapshot: Table,
    corrections: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``merchant_totals`` of ``history`` (with ``last_seq``) from its change feed.

    The first run writes each row's contribution to ``snapshot``, sorted by id so that a batch reads
    only the id ranges it touches. Later versions of those rows are appended to ``corrections``.
    Each change event retracts the current contribution for its id and then adds the new row.
    """
    has_transactions = F.col("total_transactions") > 0
    if not table.exists():
        contributions = history.select(
            "id", "merchant_id", "amount", "errors", "last_seq"
        )
        snapshot.replace(contributions.orderBy("id"))
        corrections.create_if_missing(contributions.schema, sorted_by=["id"])
        table.replace(merchant_totals(snapshot.read()), sorted_by=["merchant_id"])
    snapshot_df = snapshot.read()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        change_set = build_change_set(snapshot_df.union(corrections.read()), batch_df)
        if change_set.added.isEmpty():
            return
        # Commit the totals first, with the batch id. If the corrections write fails, the replayed
        # batch produces the same change set and writes only the corrections.
        if table.notes.get("batch") != batch_id:
            updated_totals = _apply_deltas(
                table.read(), change_set.added, change_set.removed
            )
            table.patch(
                updated_totals, ["merchant_id"], keep=has_transactions, batch=batch_id
            )
        append_rows(corrections, change_set.added.select(*snapshot_df.columns))

    return apply_batches(table, updates, process_batch, every)


def _apply_deltas(totals: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Return updated totals for the merchants with added or removed rows."""
    measures = (*MERCHANT_COUNT_COLUMNS, "net_revenue")
    retractions = merchant_totals(removed).withColumns(
        {name: -F.col(name) for name in measures}
    )
    deltas = stage(merchant_totals(added).unionByName(retractions))
    existing_totals = pruned_semi_join(totals, deltas, ["merchant_id"])
    return (
        existing_totals.unionByName(deltas)
        .groupBy("merchant_id")
        .agg(
            *(F.sum(name).alias(name) for name in MERCHANT_COUNT_COLUMNS),
            total_or_zero("net_revenue").alias("net_revenue"),
        )
    )
