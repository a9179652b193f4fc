"""Customer change feed: dimension upserts (SCD Type 1) and profile history (SCD Type 2)."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.cleaning.users import STRICT, standardize_users, usable_users
from cardmart.incremental.writes import upsert
from cardmart.operators.as_of import join_as_of
from cardmart.operators.joins import pruned_semi_join
from cardmart.operators.ordering import add_row_numbers, add_running_columns
from cardmart.operators.reshape import union_all
from cardmart.operators.survivors import keep_last
from cardmart.sources.scratch import stage
from cardmart.sources.warehouse import Table
from cardmart.star.dimensions import CUSTOMER_ATTRIBUTES

# A change in any of these columns creates a new version of the customer's profile.
TRACKED_COLUMNS = (
    "address",
    "employment_status",
    "yearly_income",
    "total_debt",
    "credit_score",
)


def clean_updates(updates: DataFrame, aliases: DataFrame, as_of: dt.date) -> DataFrame:
    """Clean valid updates with the customer file's rules, keeping ``changed_at`` and ``seq``."""
    valid_df = usable_users(updates.filter(F.col("changed_at").isNotNull()))
    return standardize_users(valid_df, aliases, as_of).withColumnRenamed(
        "id", "customer_id"
    )


def get_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct raw updates without a valid id or timestamp, with a ``reason``."""
    reason = (
        F.when(F.col("id").isNull(), "missing_id")
        .when(F.col("changed_at").isNull(), "missing_time")
        .otherwise(STRICT.reason())
    )
    validated_df = STRICT.read(updates).withColumn("reason", reason).drop("typed")
    return validated_df.filter(F.col("reason").isNotNull()).distinct()


def upsert_customers(
    dimension: Table, checkpoint_table: Table, cleaned_updates: DataFrame
) -> DataFrame:
    """Upsert each customer's latest record, assigning the next surrogate keys to new customers.

    Existing keys are preserved. Returns the full dimension with each row's ``outcome``:
    ``inserted``, ``updated`` or ``unchanged``. ``checkpoint_table`` stores the timestamp and
    sequence number last applied per customer, so updates may arrive in any batches and any order.
    """
    current_df = dimension.read()
    attributes = F.struct(*CUSTOMER_ATTRIBUTES)
    outcome = F.col("outcome")
    latest_df = _checkpoint_latest_records(
        checkpoint_table, cleaned_updates, dimension.notes.get("edition")
    )
    before_df = current_df.select(
        "customer_key", "customer_id", attributes.alias("before")
    )
    changed_df = stage(
        latest_df.join(before_df, "customer_id", "left")
        .filter(~attributes.eqNullSafe(F.col("before")))
        .withColumn(
            "outcome", F.when(F.isnull("before"), "inserted").otherwise("updated")
        )
        .select(*current_df.columns, outcome)
    )

    if not changed_df.isEmpty():
        max_key = F.coalesce(current_df.agg(F.max("customer_key")).scalar(), F.lit(0))
        inserts_df = changed_df.filter(outcome == "inserted").drop("customer_key")
        keyed_inserts_df = add_row_numbers(
            inserts_df, "customer_key", ["customer_id"], after=max_key
        )
        upserts_df = keyed_inserts_df.unionByName(
            changed_df.filter(outcome == "updated")
        ).drop("outcome")
        upsert(dimension, stage(upserts_df), ["customer_id"])

    result_df = dimension.read().join(
        changed_df.select("customer_id", outcome), "customer_id", "left"
    )
    return result_df.select(
        *current_df.columns, F.coalesce(outcome, F.lit("unchanged")).alias("outcome")
    )


def _checkpoint_latest_records(
    checkpoint_table: Table, cleaned_updates: DataFrame, edition: str | None
) -> DataFrame:
    """Checkpoint and return each customer's latest record, unless a newer one was already applied.

    Records equal to the checkpoint are still returned, so a run that fails later can be retried.
    """
    key_cols = ["customer_id"]
    record_version = F.struct("changed_at", "seq")
    latest_df = stage(keep_last(cleaned_updates, "customer_id", record_version))
    checkpoint_cols = [*key_cols, record_version.alias("applied")]
    if not checkpoint_table.exists() or checkpoint_table.notes["edition"] != edition:
        checkpoint_table.replace(
            latest_df.select(*checkpoint_cols), edition=edition, sorted_by=key_cols
        )
        return latest_df
    joined_df = latest_df.join(
        pruned_semi_join(checkpoint_table.read(), latest_df, key_cols), key_cols, "left"
    )
    applicable_df = joined_df.filter(
        F.isnull("applied") | (record_version >= F.col("applied"))
    )
    if not (
        newer_df := applicable_df.filter(~record_version.eqNullSafe(F.col("applied")))
    ).isEmpty():
        checkpoint_table.patch(newer_df.select(*checkpoint_cols), key_cols)
    return applicable_df.drop("applied")


def customer_history(users: DataFrame, cleaned_updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of customer profiles, with each version's validity period.

    The initial version from the customer file has no start time, so its ``valid_from`` is null.
    """
    dedup_key = F.struct("customer_id", "changed_at").alias("moment")
    changes_df = keep_last(
        cleaned_updates.select(dedup_key, "seq", *TRACKED_COLUMNS), "moment", "seq"
    )
    records_df = union_all(
        [
            users.select(F.col("id").alias("customer_id"), *TRACKED_COLUMNS),
            changes_df.select("moment.*", *TRACKED_COLUMNS).withColumnRenamed(
                "changed_at", "valid_from"
            ),
        ]
    )
    with_previous_df = add_running_columns(
        records_df, ["customer_id"], ["valid_from"], previous=TRACKED_COLUMNS
    )
    version_starts_df = with_previous_df.filter(
        ~F.struct(*TRACKED_COLUMNS).eqNullSafe(F.col("previous"))
    ).drop("previous")
    versions_df = stage(
        add_row_numbers(version_starts_df, "version", ["valid_from"], ["customer_id"])
    )

    version_ends_df = versions_df.select(
        "customer_id",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions_df.join(version_ends_df, ["customer_id", "version"], "left").select(
        "customer_id",
        F.col("version").cast("int"),
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
        *TRACKED_COLUMNS,
    )


def transactions_with_profile(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Join each payment to the customer profile as of its timestamp, keeping one row per payment."""
    profiles_df = history.select(
        F.col("customer_id").alias("client_id"),
        "valid_from",
        "valid_to",
        "version",
        "employment_status",
        "yearly_income",
        "credit_score",
    )
    payments_df = payments.select("transaction_id", "client_id", "ts", "amount")
    return join_as_of(payments_df, profiles_df, "client_id", "ts")
