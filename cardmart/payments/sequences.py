"""Payment analyses that compare each payment with the ones before or after it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.cleaning.transactions import IN_STORE, NOT_APPLICABLE, has_error
from cardmart.functions.calendar import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    to_epoch_seconds,
)
from cardmart.functions.money import percent, total_or_zero
from cardmart.operators.ordering import add_running_columns

DOUBLE_CHARGE_SECONDS = 5 * SECONDS_PER_MINUTE
STATE_CHANGE_SECONDS = SECONDS_PER_HOUR
RETRY_SECONDS = 15 * SECONDS_PER_MINUTE
MONTHLY_GAP_DAYS = (26, 35)
MIN_CHARGES = 3


def filter_purchases(payments: DataFrame, *required_cols: str) -> DataFrame:
    """Return payments with a positive amount and non-null ``ts`` and ``required_cols``."""
    return payments.filter(F.col("amount") > 0).dropna(subset=["ts", *required_cols])


def double_charges(payments: DataFrame) -> DataFrame:
    """Find successful charges that duplicate the card, merchant and amount of a recent charge."""
    charge_keys = ["card_id", "merchant_id", "amount"]
    charges = filter_purchases(payments, *charge_keys).filter(~has_error())
    duplicates = _find_consecutive_payments(charges, charge_keys, DOUBLE_CHARGE_SECONDS)
    return duplicates.select(
        "transaction_id", "previous_id", *charge_keys, "ts", "gap_seconds"
    )


def rapid_state_changes(payments: DataFrame) -> DataFrame:
    """Find in-store purchases made implausibly soon after the card's last one in another state."""
    state = F.col("state")
    in_store = (
        filter_purchases(payments, "card_id")
        .withColumn("state", F.upper(F.trim("merchant_state")))
        .filter((F.col("use_chip") == IN_STORE) & ~state.isin("", NOT_APPLICABLE))
    )
    consecutive = _find_consecutive_payments(
        in_store, ["card_id"], STATE_CHANGE_SECONDS, carry=["state"]
    )
    return consecutive.filter(state != F.col("previous.state")).select(
        "transaction_id",
        "card_id",
        "ts",
        state,
        "previous_id",
        F.col("previous.state").alias("previous_state"),
        "gap_seconds",
    )


def _find_consecutive_payments(
    payments: DataFrame,
    keys: Sequence[str],
    max_gap_seconds: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return payments within ``max_gap_seconds`` of the previous payment with the same ``keys``."""
    order_cols = ["ts", "transaction_id"]
    lagged = add_running_columns(
        payments.select(*keys, *order_cols, *carry),
        keys,
        order_cols,
        previous=[*order_cols, *carry],
    )
    return lagged.withColumns(
        {
            "previous_id": F.col("previous.transaction_id"),
            "gap_seconds": to_epoch_seconds(F.col("ts"))
            - to_epoch_seconds(F.col("previous.ts")),
        }
    ).filter(F.col("gap_seconds") <= max_gap_seconds)


def failed_payment_recovery(payments: DataFrame) -> DataFrame:
    """Summarize failed purchases, recoveries within the retry window and lost amount per merchant."""
    attempt_keys = ["client_id", "merchant_id", "amount"]
    is_failed = F.col("failed")
    negated_ts = F.col("countdown")
    attempts = filter_purchases(payments, *attempt_keys).select(
        *attempt_keys,
        "transaction_id",
        has_error().alias("failed"),
        (-to_epoch_seconds(F.col("ts"))).alias("countdown"),
    )
    # In reverse chronological order, the running max is the earliest success following a failure.
    order_cols = ["countdown", "failed", "transaction_id"]
    with_next_success = add_running_columns(
        attempts,
        attempt_keys,
        order_cols,
        maxima={"success": F.when(~is_failed, negated_ts)},
    )
    is_recovered = (negated_ts - F.col("success") <= RETRY_SECONDS).eqNullSafe(True)
    return (
        with_next_success.filter(is_failed)
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("failed_count"),
            F.count_if(is_recovered).alias("recovered_count"),
            percent(F.count_if(is_recovered), F.count("*")).alias("recovery_pct"),
            total_or_zero(F.when(~is_recovered, F.col("amount"))).alias("lost_amount"),
        )
    )


def recurring_payments(payments: DataFrame, today: Column) -> DataFrame:
    """Detect subscriptions: consecutive monthly charges with the same customer, merchant and amount.

    A subscription is active if its next charge is not overdue as of ``today``.
    """
    series_keys = ["client_id", "merchant_id", "amount"]
    charges = filter_purchases(payments, *series_keys).filter(~has_error())
    # collect_set is bounded by the date range even for hot keys, and most series have too few
    # distinct days to pass the filter.
    charge_days = (
        charges.groupBy(*series_keys)
        .agg(F.collect_set(F.col("ts").cast("date")).alias("days"))
        .filter(F.size("days") >= MIN_CHARGES)
        .select(*series_keys, F.explode("days").alias("day"))
    )
    series_window = Window.partitionBy(*series_keys).orderBy("day")
    is_monthly_gap = F.datediff("day", F.lag("day").over(series_window)).between(
        *MONTHLY_GAP_DAYS
    )
    runs = (
        charge_days.withColumn("starts_run", ~is_monthly_gap.eqNullSafe(True))
        .withColumn("run", F.count_if("starts_run").over(series_window))
        .groupBy(*series_keys, "run")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("*").alias("charge_count"),
        )
    )
    is_active = F.datediff(today, "last_date") <= max(MONTHLY_GAP_DAYS)
    subscriptions = runs.filter(F.col("charge_count") >= MIN_CHARGES).drop("run")
    return subscriptions.withColumn("is_active", is_active)
