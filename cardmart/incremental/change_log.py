"""Append-only log of all changes to the payment history since its last full load.

Each file delivery or batch of CDC messages is committed as a single append. The cleaned, calendar,
merchant and fact tables each checkpoint their log position and catch up on the next build. A job
can therefore be interrupted at any point and still apply each change exactly once, and a rebuilt
table replays all changes. Reloading the history starts a new log.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart import tables
from cardmart.incremental.change_feed import (
    get_latest_messages,
    build_change_set,
    add_default_cdc_columns,
)
from cardmart.operators.joins import pruned_anti_join, lookup_join, shuffle_if_large
from cardmart.operators.survivors import keep_first, keep_last
from cardmart.sources.scratch import scoped, stage
from cardmart.sources.warehouse import Warehouse

SOURCE_POSITION_COLUMNS = ("file_name", "line_no")
# Every reader of a changed table rebroadcasts the changed ids, and many may run concurrently.
MAX_BROADCAST_IDS = 100_000


class Batch(NamedTuple):
    """A single change log entry.

    Attributes:
        rows: One cleaned row per id, with ``ts``, ``is_deleted`` and the ``last_seq`` of its CDC
            message, which is null for rows from a file delivery.
        basis: The checkpoint a table stores after applying the batch: the history's ``load`` id
            and the log ``position``.
    """

    rows: DataFrame
    basis: dict

    @property
    def is_delivery(self) -> bool:
        return self.rows.select("last_seq").first().last_seq is None


class ChangeLog:
    """The log of file deliveries and CDC messages for a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._table, self._history = map(
            warehouse.table, (tables.CHANGES, tables.RAW_TRANSACTIONS)
        )

    @property
    def position(self) -> int:
        """The latest log position; 0 if there are no changes since the last full load."""
        metadata = self._table.notes
        return (
            self._table.version if metadata and metadata["load"] == self._load() else 0
        )

    def add_messages(self, updates: DataFrame) -> None:
        """Append each id's latest message if newer. Batching, order and duplicates do not matter."""
        with scoped(self._spark):
            if self.position:
                self._add(
                    build_change_set(
                        self._table.read().select("id", "last_seq"), updates
                    ).added
                )
            else:
                self._add(stage(get_latest_messages(updates)))

    def add_delivery(self, records: DataFrame, transactions: DataFrame) -> None:
        """Append the first record per id, skipping ids that already exist or were deleted."""
        existing_ids = transactions.select("id")
        if self.position:
            existing_ids = existing_ids.union(self._table.read().select("id"))
        with scoped(self._spark):
            deduped_df = stage(
                keep_first(records, "id", F.struct(*SOURCE_POSITION_COLUMNS)).drop(
                    *SOURCE_POSITION_COLUMNS
                )
            )
            self._add(
                add_default_cdc_columns(
                    pruned_anti_join(deduped_df, existing_ids, ["id"])
                )
            )

    def after(self, basis: dict) -> Iterator[Batch]:
        """Yield the batches logged after the checkpoint ``basis``, oldest first."""
        last_applied = max(basis["position"], self._table.notes.get("start", 0))
        for position in range(last_applied + 1, self.position + 1):
            yield Batch(
                self._table.appended_in(position), basis | {"position": position}
            )

    def laid_over(self, payments: DataFrame) -> DataFrame:
        """Merge all logged changes into ``payments`` on ``transaction_id``, including ``origin``."""
        origin = F.when(F.isnull("last_seq"), "delivery").otherwise("update")
        changes_df = self._table.read().withColumns(
            {"transaction_id": F.col("id"), "origin": origin}
        )
        latest_df = keep_last(changes_df, "transaction_id", F.struct("last_seq"))
        changed_ids = shuffle_if_large(
            changes_df.select("transaction_id"), MAX_BROADCAST_IDS
        )
        unchanged_df = payments.join(changed_ids, "transaction_id", "left_anti")
        return unchanged_df.union(
            latest_df.filter("NOT is_deleted").select(*unchanged_df.columns)
        )

    def with_last_seq(self, rows: DataFrame, key: str) -> DataFrame:
        """Add ``last_seq``, the highest logged sequence number for each row's id, or null if none."""
        if not self.position:
            return rows.withColumn("last_seq", F.lit(None).cast("bigint"))
        messages_df = self._table.read().filter("last_seq IS NOT NULL")
        last_seq_df = messages_df.groupBy(F.col("id").alias(key)).agg(
            F.max("last_seq").alias("last_seq")
        )
        return lookup_join(rows, last_seq_df, key, "left").select(
            *rows.columns, "last_seq"
        )

    def _add(self, rows: DataFrame) -> None:
        if rows.isEmpty():
            return
        if not self.position:
            start_version = self._table.version + 1
            self._table.replace(
                rows.limit(0), load=self._load(), start=start_version, sorted_by=["id"]
            )
        self._table.append(rows)

    def _load(self) -> str | None:
        return self._history.notes.get("edition")
