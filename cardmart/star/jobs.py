"""Jobs that rebuild and export the star schema tables."""

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart import tables
from cardmart.incremental.writes import UNDATED_PARTITION
from cardmart.plans.workspace import Workspace
from cardmart.sources import scratch
from cardmart.star import exports
from cardmart.star.fact import Dimensions

SECRET_ENV_VAR = "CARDMART_TOKEN_SECRET"

log = logging.getLogger(__name__)


def dim_date(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the date dimension over the date range of the transactions."""
    dates = Workspace(spark, source_dir, warehouse_dir).publish(tables.DIM_DATE)
    first_date, last_date = dates.agg(F.min("full_date"), F.max("full_date")).first()
    log.info("The calendar runs from %s to %s", first_date, last_date)
    return dates


def dim_customer(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Build the customer dimension."""
    return Workspace(spark, source_dir, warehouse_dir, as_of).publish(
        tables.DIM_CUSTOMER
    )


def dim_card(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the card dimension."""
    return Workspace(spark, source_dir, warehouse_dir).publish(tables.DIM_CARD)


def dim_merchant(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the merchant dimension, using each merchant's most frequent location."""
    return Workspace(spark, source_dir, warehouse_dir).publish(tables.DIM_MERCHANT)


def dim_mcc(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the merchant category dimension."""
    return Workspace(spark, source_dir, warehouse_dir).publish(tables.DIM_MCC)


def fact_transactions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the fact table, after all five dimensions."""
    return Workspace(spark, source_dir, warehouse_dir).publish(tables.FACT)


def export_facts_by_month(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    month: dt.date | None = None,
) -> DataFrame:
    """Export the denormalized facts partitioned by month, and return control totals.

    Once the export is up to date, only the partition for ``month`` (by default the latest) is
    republished.
    """
    warehouse = Workspace(spark, source_dir, warehouse_dir).stored(tables.FACT)
    fact_table = warehouse.table(tables.FACT)
    export_table = warehouse.table("exports.facts_by_month")
    dimensions = Dimensions(*map(warehouse.read, tables.DIMENSIONS))
    exports.update_export(
        export_table, fact_table, warehouse.table(tables.TRANSACTIONS), dimensions
    )

    (export_dir,) = export_table.paths()
    month = month or dimensions.dates.agg(F.max("full_date")).first()[0]
    partition = month.isoformat()[:7] if month else UNDATED_PARTITION
    exports.republish_months(fact_table.read(), dimensions, export_dir, [partition])
    log.info("The monthly export is in %s", export_dir)
    return exports.describe_export(export_table.read())


def masked_card_export(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    secret: str | None = None,
) -> DataFrame:
    """Export the card dimension with masked card numbers and no security codes.

    Tokens are keyed by ``secret``, falling back to the ``CARDMART_TOKEN_SECRET`` environment
    variable. If the dimension has to be built first, no intermediate files are written.
    """
    secret = secret or os.environ.get(SECRET_ENV_VAR)
    if not secret:
        raise ValueError(
            f"Card tokens need a secret: pass one, or set {SECRET_ENV_VAR}"
        )
    workspace = Workspace(spark, source_dir, warehouse_dir)
    export_table = workspace.warehouse.table("exports.masked_cards")
    with scratch.in_memory():
        export_table.replace(
            exports.mask_cards(workspace.table(tables.DIM_CARD), secret.encode())
        )
    return export_table.read()
