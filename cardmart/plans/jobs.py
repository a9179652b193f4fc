"""Jobs that load the sources and build the whole warehouse."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.plans.build import Build, get_as_of_date
from cardmart.plans.reports import compute_raw_layer_totals, compute_table_totals
from cardmart.plans.workspace import Workspace
from cardmart.sources.folder import SourceFolder
from cardmart.sources.warehouse import Warehouse


def load_raw_layer(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Load the four source files as-is into string-typed tables, overwriting any previous load."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return compute_raw_layer_totals(workspace.stored("ingestion", redo=["ingestion"]))


def refresh_table(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    table: str,
    as_of: dt.date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Refresh a single table and any stale upstream dependencies, then return it.

    Source changes are detected by file size and modification time. ``as_of`` defaults to today.
    """
    sources = SourceFolder(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    build = Build(sources, warehouse, as_of or get_as_of_date(), strict)
    name, *other_matches = sorted(build.resolve([table]))
    if other_matches:
        raise ValueError(f"{table} could be any of {name}, {', '.join(other_matches)}")
    build.run([name])
    return warehouse.read(name)


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    as_of: dt.date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the raw, cleaned, star schema and mart tables from the four source files.

    Every table is fully overwritten, and ``as_of`` defaults to today. Returns the row count and
    control total of each table.
    """
    build = Build.begin(spark, source_dir, warehouse_dir, as_of, strict)
    build.run()
    return _get_build_totals(build)


def resume_warehouse_build(
    spark: SparkSession, warehouse_dir: str, start_at: str | None = None
) -> DataFrame:
    """Resume an interrupted build, or rerun it from the table or layer ``start_at``.

    Returns the totals of every table, with a ``written`` flag for the tables this run wrote.
    """
    build = Build.reopen(spark, warehouse_dir)
    written_tables = build.run() if start_at is None else build.rerun_from(start_at)
    qualified_name = F.concat_ws(".", "layer", "table_name")
    return _get_build_totals(build).withColumn(
        "written", qualified_name.isin(written_tables)
    )


def _get_build_totals(build: Build) -> DataFrame:
    published_tables = (
        name
        for name, step in build.steps.items()
        if not step.on_request and not name.startswith("quarantine.")
    )
    return compute_table_totals(build.warehouse, published_tables)
