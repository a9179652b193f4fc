"""Jobs that overwrite the cleaned tables.

With ``strict``, an unparseable row fails the job before the table is overwritten. Otherwise such
rows are written, with a reason, to the table of the same name in the ``quarantine`` layer.
"""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from cardmart import tables
from cardmart.cleaning.cards import usable_cards
from cardmart.cleaning.categories import usable_categories
from cardmart.plans.workspace import Workspace

log = logging.getLogger(__name__)


def clean_transactions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Cast and standardise the raw transactions."""
    workspace = Workspace(spark, source_dir, warehouse_dir, strict=strict)
    return workspace.publish(tables.TRANSACTIONS, "quarantine.transactions")


def clean_users(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: dt.date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Deduplicate, cast and standardise the customer file."""
    workspace = Workspace(spark, source_dir, warehouse_dir, as_of, strict)
    return workspace.publish(tables.USERS, "quarantine.users")


def clean_cards(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Deduplicate the card file by card number, then cast and standardise it."""
    workspace = Workspace(spark, source_dir, warehouse_dir, strict=strict)
    cards = workspace.publish(tables.CARDS, "quarantine.cards")
    log.info(
        "%d cards before de-duplication", usable_cards(workspace.raw("cards")).count()
    )
    return cards


def clean_mcc(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Normalise the category codes and names, and drop trailer rows and duplicates."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    categories = workspace.publish(tables.MCC)
    valid_categories = usable_categories(workspace.raw("mcc"))
    log.info(
        "%d categories after the junk filter, before de-duplication",
        valid_categories.count(),
    )
    return categories


def dedup_transactions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the cleaned transactions by id, keeping the full timestamp.

    If ``warehouse_dir`` is set, the result is written there and downstream payment jobs read it.
    """
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return (
        workspace.publish(tables.PAYMENTS)
        if warehouse_dir
        else workspace.table(tables.PAYMENTS)
    )
