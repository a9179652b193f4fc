"""Access to the input tables of a job."""

import datetime as dt
import logging
from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart import tables
from cardmart.cleaning.payments import PAYMENT_COLUMNS, payments
from cardmart.cleaning.transactions import timed_transactions
from cardmart.plans.build import Build
from cardmart.sources.folder import SourceFolder
from cardmart.sources.scratch import new_scratch_path
from cardmart.sources.warehouse import Warehouse
from cardmart.star import dimensions
from cardmart.star.fact import build_natural_key_facts, find_duplicate_card_ids

log = logging.getLogger(__name__)


class Workspace:
    """A source folder together with the warehouse built from it.

    A table is read from the warehouse if it is stored there and up to date. Otherwise it is derived
    lazily from the sources within the job's query plan, so unused columns are pruned. Without a
    ``warehouse_dir``, stored tables are temporary and last until the application ends. ``as_of``
    defaults to the warehouse's last recorded date, falling back to today.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        warehouse_dir: str | None = None,
        as_of: dt.date | None = None,
        strict: bool = False,
    ):
        self.sources = SourceFolder(spark, source_dir)
        self.warehouse = Warehouse(spark, warehouse_dir or new_scratch_path(spark))
        self._build = Build(self.sources, self.warehouse, as_of, strict)
        self.as_of = self._build.as_of
        self.changes = self._build.changes
        self.settings = self._build.settings

    def holds(self, name: str) -> bool:
        """Return whether the table is stored and fully up to date."""
        return not any(
            name in stale_tables for stale_tables in self._build.stale([name])
        )

    def is_built(self, name: str) -> bool:
        """Return whether the table is stored and needs no rebuild. It may lag the change log."""
        return name not in self._build.stale([name])[0]

    def table(self, name: str) -> DataFrame:
        """Read a raw, cleaned or dimension table if it is up to date, otherwise derive it."""
        if self.holds(name):
            return self.warehouse.read(name)
        step = self._build.steps[name]
        if step.absorb and self._has_changes():
            return self.stored(name).read(name)
        return step.compute(*map(self.table, step.inputs))

    def stored(self, *names: str, redo: Iterable[str] = ()) -> Warehouse:
        """Bring the named tables up to date and return the warehouse."""
        self._build.run(names, redo)
        return self.warehouse

    def publish(self, name: str, *related_tables: str) -> DataFrame:
        """Rebuild the table and ``related_tables``, then log its row count and return it."""
        self._build.run([name, *related_tables], redo=[name, *related_tables])
        published_df = self.warehouse.read(name)
        log.info("%s holds %d rows", name, published_df.count())
        return published_df

    def raw(self, source: str) -> DataFrame:
        return self.table(f"ingestion.{source}")

    @property
    def transactions(self) -> DataFrame:
        return self.table(tables.TRANSACTIONS)

    def payments(self, *columns: str) -> DataFrame:
        """Return one row per transaction ID, including incremental deliveries and corrections.

        Selects ``columns``, by default all except ``origin`` (history, delivery or update).
        """
        columns = columns or PAYMENT_COLUMNS
        if self.holds(tables.PAYMENTS):
            history_df = self.warehouse.read(tables.PAYMENTS)
        else:
            value_cols = [name for name in columns if name != "origin"]
            history_df = payments(
                timed_transactions(self.raw("transactions")), value_cols
            )
        history_df = history_df.withColumn("origin", F.lit("history")).select(
            "transaction_id", *columns
        )
        return self.changes.laid_over(history_df) if self._has_changes() else history_df

    @cached_property
    def customers(self) -> DataFrame:
        return self._dimension(
            tables.DIM_CUSTOMER, dimensions.customer_columns, tables.USERS
        )

    @cached_property
    def cards(self) -> DataFrame:
        return self._dimension(tables.DIM_CARD, dimensions.card_columns, tables.CARDS)

    @cached_property
    def merchants(self) -> DataFrame:
        derive_fn = dimensions.merchant_locations
        return self._dimension(tables.DIM_MERCHANT, derive_fn, tables.TRANSACTIONS)

    @cached_property
    def categories(self) -> DataFrame:
        return self._dimension(tables.DIM_MCC, dimensions.category_columns, tables.MCC)

    @cached_property
    def facts(self) -> DataFrame:
        """The fact table rows, with natural keys instead of surrogate keys."""
        return build_natural_key_facts(
            self.transactions, find_duplicate_card_ids(self.cards)
        )

    def _has_changes(self) -> bool:
        return self.changes.position > 0 and self.holds(tables.RAW_TRANSACTIONS)

    def _dimension(
        self, name: str, derive_fn: Callable[[DataFrame], DataFrame], cleaned_table: str
    ) -> DataFrame:
        """Return a dimension without its surrogate key, to skip key generation if it is not stored."""
        if self.is_built(name):
            df = self.table(name)
            return df.drop(df.columns[0])
        return derive_fn(self.table(cleaned_table))
