"""Incremental refresh of the monthly finance mart that recomputes only the changed months."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions.calendar import month_name
from cardmart.incremental.followers import get_changed_months
from cardmart.incremental.writes import UNDATED_PARTITION, month_partition, upsert
from cardmart.marts.finance import MONTH_KEYS, finance_monthly_by_date
from cardmart.sources.scratch import stage
from cardmart.sources.warehouse import Table
from cardmart.star.fact import build_natural_key_facts, find_duplicate_card_ids


def restate_months(
    mart: Table, cleaned: Table, cards: DataFrame, settings: dict
) -> DataFrame:
    """Refresh the ``finance_monthly`` mart from the cleaned transactions.

    Returns every month in the old or the new mart, with its ``previous_net_revenue`` and a
    ``status`` of ``new``, ``removed``, ``restated`` or ``unchanged``. A mart built from a
    different historical load, or with different ``settings``, gets a full refresh.
    """
    basis = cleaned.notes["basis"]
    mart_metadata = mart.notes
    is_incremental = (
        mart_metadata["basis"]["load"] == basis["load"]
        and mart_metadata["settings"] == settings
    )
    changed_months = [
        month
        for month in get_changed_months(cleaned, mart_metadata["basis"])
        if month != UNDATED_PARTITION
    ]

    def needs_recompute(date_col: Column) -> Column:
        if not is_incremental or not changed_months:
            return F.lit(not is_incremental)
        first_month, last_month = (
            F.to_date(F.lit(f"{month}-01"))
            for month in (changed_months[0], changed_months[-1])
        )
        # The range predicate is logically redundant, but it enables Parquet file skipping.
        return date_col.between(first_month, F.last_day(last_month)) & month_partition(
            date_col
        ).isin(changed_months)

    facts = build_natural_key_facts(
        cleaned.read().filter(needs_recompute(F.col("date"))),
        find_duplicate_card_ids(cards),
    )
    recomputed = finance_monthly_by_date(facts)

    existing = mart.read()
    measures = F.struct(
        *(name for name in existing.columns if name not in (*MONTH_KEYS, "month_name"))
    )
    old, new = F.col("old"), F.col("new")
    is_recomputed = needs_recompute(F.make_date(*MONTH_KEYS, F.lit(1)))
    status = (
        F.when(old.isNull(), "new")
        .when(new.isNull(), "removed")
        .when(old == new, "unchanged")
        .otherwise("restated")
    )
    report = stage(
        existing.select(*MONTH_KEYS, measures.alias("old"))
        .join(
            recomputed.select(*MONTH_KEYS, measures.alias("new")),
            list(MONTH_KEYS),
            "full",
        )
        .withColumn("new", F.when(is_recomputed, new).otherwise(old))
        .select(
            *MONTH_KEYS,
            month_name(F.col("month")).alias("month_name"),
            "new.*",
            old.net_revenue.alias("previous_net_revenue"),
            status.alias("status"),
        )
    )
    if changed_months or not is_incremental:
        changes = report.filter(F.col("status") != "unchanged").select(
            *existing.columns
        )
        has_transactions = F.isnotnull("total_transactions")
        upsert(
            mart,
            changes,
            MONTH_KEYS,
            keep=has_transactions,
            basis=basis,
            settings=settings,
        )
    return report
