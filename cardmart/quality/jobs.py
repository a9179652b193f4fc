"""Data quality jobs for the sources and the warehouse."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart import tables
from cardmart.cleaning import cards, categories, transactions, users
from cardmart.operators.reshape import union_all
from cardmart.incremental.writes import get_partition_values
from cardmart.plans.workspace import Workspace
from cardmart.quality import (
    accounting,
    cleaning_effects,
    completeness,
    constraints,
    integrity,
    raw_values,
)
from cardmart.schemas import SOURCE_COLUMNS
from cardmart.sources.deliveries import parse_records
from cardmart.star.fact import Dimensions


def raw_column_profile(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Profile every raw column to detect missing, padded and unexpected values before cleaning."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return union_all(
        raw_values.profile_columns(workspace.raw(source), f"raw_{source}", columns)
        for source, columns in SOURCE_COLUMNS.items()
    )


def strict_type_check(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report, before loading, which strictly typed columns would fail a strict run."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    inputs = {
        "raw_transactions": (workspace.raw("transactions"), transactions),
        "transaction_updates": (
            workspace.sources.table("transaction_updates"),
            transactions,
        ),
        "raw_users": (workspace.raw("users"), users),
        "user_updates": (workspace.sources.table("user_updates"), users),
        "raw_cards": (workspace.raw("cards"), cards),
    }
    return raw_values.count_strict_failures(
        {
            name: (rules.read_keyed(raw_df), rules.STRICT)
            for name, (raw_df, rules) in inputs.items()
        }
    )


def label_spellings(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List every spelling in the eight label columns, flagging those not in the alias table."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    aliases = workspace.sources.aliases()
    return raw_values.label_spellings(
        workspace.raw("users"), workspace.raw("cards"), aliases
    )


def money_parse_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report how each raw income, debt and credit limit is parsed, to trace zeros and nulls."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return raw_values.money_parse_report(workspace.raw("users"), workspace.raw("cards"))


def parse_transaction_csv(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse delivered records into the twelve raw columns and quarantine malformed ones."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    records = parse_records(workspace.sources.table("transaction_lines"))
    malformed = records.filter(~F.col("well_formed")).select(
        "file_name", "line_no", "line"
    )
    workspace.warehouse.table("quarantine.malformed_records").replace(malformed)
    return records.drop("line")


def validate_transaction_files(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write delivered records to the accepted or quarantine table and return per-file counts.

    Only the partitions for these files are overwritten; previously validated files are retained.
    """
    workspace = Workspace(spark, source_dir, warehouse_dir)
    lines = workspace.sources.table("transaction_lines")
    validated_df = transactions.validate_delivery(lines)
    partition_expr = F.sha1("file_name")
    partitions = get_partition_values(lines, partition_expr)

    def overwrite_partitions(name: str, records: DataFrame) -> DataFrame:
        table = workspace.warehouse.table(name)
        table.create_if_missing(records.schema)
        table.replace_parts(records, partition_expr, partitions)
        return table.read(partitions)

    return accounting.count_file_outcomes(
        lines,
        overwrite_partitions(
            "deliveries.accepted", transactions.get_accepted_records(validated_df)
        ),
        overwrite_partitions(
            "quarantine.validated_files",
            transactions.get_quarantined_records(validated_df),
        ),
    )


def row_count_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count each source's rows at every pipeline stage to detect dropped or duplicated rows."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    facts = (
        workspace.table(tables.FACT)
        if workspace.holds(tables.FACT)
        else workspace.facts
    )
    stages = {
        "transactions": (transactions.clean_transactions, facts),
        "users": (users.usable_users, workspace.customers),
        "cards": (cards.usable_cards, workspace.cards),
        "mcc": (categories.usable_categories, workspace.categories),
    }
    return accounting.row_count_audit(
        {
            source: [
                workspace.raw(source),
                get_valid_rows(workspace.raw(source)),
                workspace.table(f"transformation.{source}"),
                curated_df,
            ]
            for source, (get_valid_rows, curated_df) in stages.items()
        }
    )


def superseded_records(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Map each record dropped by deduplication to the record that was retained."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return accounting.superseded_records(*map(workspace.raw, ("users", "cards", "mcc")))


def mart_reconciliation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile the stored marts with the fact table, reporting what each mart excludes."""
    warehouse = Workspace(spark, source_dir, warehouse_dir).stored(
        *accounting.MART_REQUIREMENTS
    )
    return accounting.mart_reconciliation(
        warehouse.read(tables.FACT),
        warehouse.read(tables.DIM_MERCHANT),
        lambda mart: warehouse.read(f"marts.{mart}"),
    )


def orphan_keys(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List customer, card and category foreign keys with no matching dimension row."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return integrity.orphan_keys(
        workspace.transactions,
        workspace.customers,
        workspace.cards,
        workspace.categories,
    )


def merchant_location_conflicts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the transaction volume that the geography marts attribute to the wrong location."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return integrity.merchant_location_conflicts(workspace.transactions)


def card_usage_violations(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find payments made with another customer's card or outside the card's validity period."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    payments = workspace.payments("ts", "client_id", "card_id", "amount")
    return integrity.card_usage_violations(payments, workspace.table(tables.DIM_CARD))


def star_constraint_check(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check the stored star schema's keys for gaps, uniqueness and referential integrity."""
    warehouse = Workspace(spark, source_dir, warehouse_dir).stored(tables.FACT)
    dimensions = Dimensions(*map(warehouse.read, tables.DIMENSIONS))
    return constraints.check_star_constraints(warehouse.read(tables.FACT), dimensions)


def cleaning_impact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Count, per column, the values that cleaning preserves, modifies, sets to null or fills."""
    workspace = Workspace(spark, source_dir, warehouse_dir, as_of)
    raw_dfs = map(workspace.raw, ("transactions", "users", "cards"))
    return cleaning_effects.cleaning_impact(
        *raw_dfs, workspace.sources.aliases(), workspace.as_of
    )


def spelling_suggestions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Suggest a canonical label for each spelling missing from the alias table."""
    aliases = Workspace(spark, source_dir, warehouse_dir).sources.aliases()
    spellings = label_spellings(spark, source_dir, warehouse_dir)
    return cleaning_effects.spelling_suggestions(spellings, aliases)


def daily_volume_check(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find days whose payment volume suggests a missing or duplicate load."""
    workspace = Workspace(spark, source_dir, warehouse_dir)
    return completeness.daily_volume_check(workspace.transactions)
