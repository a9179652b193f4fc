"""The build DAG: one step per stored table, defining its inputs and transformation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from cardmart import tables
from cardmart.cleaning.cards import clean_cards, rejected_cards
from cardmart.cleaning.categories import clean_mcc
from cardmart.cleaning.payments import dedup_transactions
from cardmart.cleaning.transactions import (
    clean_transactions,
    rejected_transactions,
    timed_transactions,
)
from cardmart.cleaning.users import clean_users, rejected_users
from cardmart.incremental import followers
from cardmart.marts.catalog import MARTS
from cardmart.schemas import SOURCE_COLUMNS
from cardmart.sources.folder import SourceFolder
from cardmart.star import dimensions
from cardmart.star.fact import Dimensions, fact_transactions

AS_OF_SETTING = "as_of"
ALIASES_SETTING = "label_aliases"

REJECT_FINDERS = {
    "transactions": rejected_transactions,
    "users": rejected_users,
    "cards": rejected_cards,
}


class RejectedRowsError(ValueError):
    """Raised in strict mode when a source contains a row that cleaning cannot parse."""


@dataclass(frozen=True)
class Step:
    """The build definition of one table.

    Attributes:
        compute: Takes the stored ``inputs``, in order, and returns the table's DataFrame.
        settings: Non-table dependencies: a source's files, or the as-of date (``AS_OF_SETTING``).
        absorb: Applies an incremental update, given the table, a change log batch and the remaining
            inputs. A table with this callback is rebuilt only when an input is rebuilt.
        follows: Additional upstream tables that count as inputs for staleness checks.
        helped_by: An optional helper table, built from the same inputs, that speeds up ``compute``.
            It is passed after the inputs if it is up to date and has no incremental changes
            applied. The result is the same either way.
        is_summary: Whether any change to an input, even an incremental one, invalidates the table.
        reads_files: Whether inputs must be plain file scans. Patched inputs are materialized first.
        sorted_by: The sort columns within each of the table's files.
        on_request: Whether the table is built only on demand and skipped in a full build.
    """

    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()
    absorb: Callable[..., None] | None = None
    follows: tuple[str, ...] = ()
    helped_by: str | None = None
    is_summary: bool = False
    reads_files: bool = False
    sorted_by: tuple[str, ...] = ()
    on_request: bool = False


def build_warehouse_steps(
    sources: SourceFolder, as_of: dt.date, strict: bool
) -> dict[str, Step]:
    """Return all steps keyed by table name, in topological order."""

    def make_cleaning_step(
        source: str, clean_fn: Callable[[DataFrame], DataFrame], **options
    ) -> Step:
        def compute(raw_df: DataFrame) -> DataFrame:
            if strict and source in REJECT_FINDERS:
                _raise_on_rejected_rows(source, raw_df)
            return clean_fn(raw_df)

        return Step(compute, (f"ingestion.{source}",), **options)

    def make_quarantine_step(source: str, **options) -> Step:
        return Step(REJECT_FINDERS[source], (f"ingestion.{source}",), **options)

    return {
        **{
            f"ingestion.{source}": Step(
                partial(sources.raw, source), settings=(source,)
            )
            for source in SOURCE_COLUMNS
        },
        tables.TRANSACTIONS: make_cleaning_step(
            "transactions", clean_transactions, absorb=followers.update_transactions
        ),
        "quarantine.transactions": make_quarantine_step(
            "transactions", helped_by=tables.TRANSACTIONS
        ),
        "quarantine.users": make_quarantine_step("users"),
        "quarantine.cards": make_quarantine_step("cards"),
        tables.USERS: make_cleaning_step(
            "users",
            lambda raw_df: clean_users(raw_df, sources.aliases(), as_of),
            settings=(ALIASES_SETTING, AS_OF_SETTING),
        ),
        tables.CARDS: make_cleaning_step(
            "cards",
            lambda raw_df: clean_cards(raw_df, sources.aliases()),
            settings=(ALIASES_SETTING,),
        ),
        tables.MCC: make_cleaning_step("mcc", clean_mcc),
        tables.PAYMENTS: Step(
            lambda raw_df: dedup_transactions(timed_transactions(raw_df)),
            ("ingestion.transactions",),
            on_request=True,
        ),
        tables.DIM_DATE: Step(
            dimensions.dim_date,
            (tables.TRANSACTIONS,),
            absorb=followers.extend_calendar,
        ),
        tables.DIM_CUSTOMER: Step(dimensions.dim_customer, (tables.USERS,)),
        tables.DIM_CARD: Step(dimensions.dim_card, (tables.CARDS,)),
        tables.DIM_MERCHANT: Step(
            dimensions.dim_merchant,
            (tables.TRANSACTIONS,),
            absorb=followers.extend_merchants,
        ),
        tables.DIM_MCC: Step(dimensions.dim_mcc, (tables.MCC,)),
        tables.FACT: Step(
            lambda transactions, *dim_dfs: fact_transactions(
                transactions, Dimensions(*dim_dfs)
            ),
            (tables.TRANSACTIONS, *tables.DIMENSIONS),
            absorb=followers.update_facts,
            reads_files=True,
            sorted_by=("date_key",),
        ),
        **{
            f"marts.{name}": Step(
                mart.build, mart.inputs, follows=(tables.FACT,), is_summary=True
            )
            for name, mart in MARTS.items()
        },
    }


def _raise_on_rejected_rows(source: str, raw_df: DataFrame) -> None:
    if rejected_row := REJECT_FINDERS[source](raw_df).select("reason").first():
        raise RejectedRowsError(
            f"Strict run stopped by a row of {source} ({rejected_row.reason})"
        )
