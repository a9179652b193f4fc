"""Incremental updates that apply a change log batch to each table. Writes scale with batch size.

Delivered rows are appended. Corrections are stored as patches, and the rows they replace are
looked up by id range. Only the fact table, which all marts read at once, is compacted when its
patches grow too large for each mart to merge on read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.incremental.change_log import MAX_BROADCAST_IDS, Batch
from cardmart.incremental.writes import month_partition, get_partition_values
from cardmart.operators.joins import pruned_semi_join
from cardmart.operators.ordering import add_row_numbers
from cardmart.operators.reshape import union_all
from cardmart.schemas import TRANSACTION_COLUMNS
from cardmart.sources.scratch import stage
from cardmart.sources.warehouse import Table
from cardmart.star.dimensions import dim_date, merchant_locations
from cardmart.star.fact import Dimensions, fact_transactions


def update_transactions(cleaned: Table, batch: Batch) -> None:
    """Apply a batch to the cleaned table and record affected months for ``get_changed_months``."""
    dates = batch.rows.filter("NOT is_deleted").select("id", "date")
    is_delivery = batch.is_delivery
    if not is_delivery:
        dates = dates.union(
            pruned_semi_join(cleaned.read().select("id", "date"), batch.rows, ["id"])
        )
    month_positions = dict.fromkeys(
        get_partition_values(dates, month_partition(F.col("date"))),
        batch.basis["position"],
    )
    metadata = {
        "basis": batch.basis,
        "changed_in": cleaned.notes.get("changed_in", {}) | month_positions,
    }
    if is_delivery:
        cleaned.append(batch.rows.select(*TRANSACTION_COLUMNS), **metadata)
    else:
        changes = batch.rows.select(*TRANSACTION_COLUMNS, "is_deleted")
        cleaned.patch(changes, ["id"], keep=~F.col("is_deleted"), **metadata)


def get_changed_months(cleaned: Table, basis: dict) -> list[str]:
    """Return the months whose rows changed after the change log position in ``basis``."""
    month_positions = cleaned.notes.get("changed_in", {})
    return sorted(
        month
        for month, position in month_positions.items()
        if position > basis["position"]
    )


def extend_calendar(dates: Table, batch: Batch) -> None:
    """Extend the date dimension to cover the batch's dates, without gaps."""
    all_dates = (
        dates.read()
        .select(F.col("full_date").alias("date"))
        .union(batch.rows.select("date"))
    )
    _append_new_members(dates, dim_date(all_dates).drop("date_key"), "full_date", batch)


def extend_merchants(merchants: Table, batch: Batch) -> None:
    """Append new merchants to the dimension, deriving their locations from the batch."""
    _append_new_members(merchants, merchant_locations(batch.rows), "merchant_id", batch)


def update_facts(fact: Table, batch: Batch, *dimensions: DataFrame) -> None:
    """Merge a batch into the fact table, reusing each id's surrogate keys in ascending order."""
    max_key = get_max_fact_key(fact)
    active_rows = stage(
        batch.rows.filter("NOT is_deleted").select(*TRANSACTION_COLUMNS)
    )
    facts = stage(
        fact_transactions(active_rows, Dimensions(*dimensions), after=max_key)
    )
    if batch.is_delivery:
        fact.append(facts, basis=batch.basis, highest_key=max_key + facts.count())
        return

    surrogate_key = "transaction_key"
    join_keys = ["transaction_id", "rank"]
    existing = pruned_semi_join(
        fact.read().select("transaction_id", surrogate_key),
        batch.rows.withColumnRenamed("id", "transaction_id"),
        ["transaction_id"],
    )
    existing, incoming = (
        add_row_numbers(df, "rank", [surrogate_key], ["transaction_id"])
        for df in (existing, facts)
    )
    joined = stage(incoming.drop(surrogate_key).join(existing, join_keys, "left"))
    inserts = joined.filter(F.isnull(surrogate_key)).drop(surrogate_key)
    changes = union_all(
        [
            joined.filter(F.isnotnull(surrogate_key)),
            add_row_numbers(inserts, surrogate_key, join_keys, after=max_key),
            batch.rows.filter("is_deleted").select(F.col("id").alias("transaction_id")),
        ]
    )
    metadata = {
        "basis": batch.basis,
        "highest_key": max_key + inserts.count(),
        "corrected": True,
    }
    fact.patch(
        changes.select(*facts.columns),
        ["transaction_id"],
        keep=F.isnotnull(surrogate_key),
        **metadata
    )
    fact.limit_patches(MAX_BROADCAST_IDS)


def has_corrections(fact: Table) -> bool:
    """Return whether any facts have been updated or deleted since the table was built."""
    return bool(fact.notes.get("corrected") or fact.patches())


def get_max_fact_key(fact: Table) -> int:
    """Return the highest surrogate key ever assigned. A fresh table's keys are contiguous from 1."""
    return fact.notes.get("highest_key") or fact.read().count()


def _append_new_members(
    dimension: Table, members: DataFrame, natural_key: str, batch: Batch
) -> None:
    """Append members missing from a dimension, continuing its surrogate key sequence."""
    existing = dimension.read()
    new_members = members.join(existing, natural_key, "left_anti")
    keyed_members = add_row_numbers(
        new_members, existing.columns[0], [natural_key], after=existing.count()
    )
    dimension.append(keyed_members, basis=batch.basis)
