"""Three-sigma rule variants: a trailing window without look-ahead, and iterative sigma clipping."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.operators.baselines import (
    MOMENT_COLUMNS,
    moment_sums,
    moment_terms,
    with_baseline,
)
from cardmart.operators.joins import lookup_join
from cardmart.operators.ordering import add_row_numbers, add_running_columns
from cardmart.sources.scratch import stage

TRAILING_DAYS = 365
MIN_BASELINE_COUNT = 10
# Maximum number of removed amounts per customer held in memory at a time.
AMOUNTS_PER_CHUNK = 100_000


def trailing_spend_outliers(payments: DataFrame) -> DataFrame:
    """Return purchases above the customer's outlier threshold for the preceding 365 days."""
    amount = F.col("amount")
    purchase_date = F.col("ts").cast("date").alias("full_date")
    purchases = stage(
        payments.filter(amount >= 0)
        .select("transaction_id", "client_id", purchase_date, amount)
        .dropna()
    )
    # Pre-aggregate by day to bound the window partition size, even for high-volume customers.
    daily_df = purchases.groupBy("client_id", "full_date").agg(
        F.max(amount).alias("largest"), *moment_sums(amount)
    )
    client_window = Window.partitionBy("client_id").orderBy(F.unix_date("full_date"))

    def cumulative_sum(moment: str, lag_days: int) -> Column:
        frame = client_window.rangeBetween(Window.unboundedPreceding, -lag_days)
        return F.coalesce(F.sum(moment).over(frame), F.lit(0))

    trailing_df = daily_df.withColumns(
        {
            m: cumulative_sum(m, 1) - cumulative_sum(m, TRAILING_DAYS + 1)
            for m in MOMENT_COLUMNS
        }
    )
    baselines = with_baseline(trailing_df.filter(F.col("n") >= MIN_BASELINE_COUNT))
    outlier_days = baselines.filter(F.col("largest") > F.col("ceiling")).select(
        "client_id",
        "full_date",
        "ceiling",
        F.col("n").alias("baseline_count"),
        F.col("mean").alias("baseline_mean"),
        F.col("stddev").alias("baseline_stddev"),
    )
    candidates = lookup_join(purchases, outlier_days, ["client_id", "full_date"])
    return candidates.filter(amount > F.col("ceiling")).select(
        *purchases.columns, "baseline_count", "baseline_mean", "baseline_stddev"
    )


def clipped_spend_baselines(payments: DataFrame) -> DataFrame:
    """Compute each customer's baseline by sigma clipping: removing outliers until none remain.

    The retained amounts are always the customer's smallest, and adding larger amounts never turns a
    smaller one into an outlier. Clipping therefore converges at the highest amount that is not an
    outlier among the amounts up to and including it. Running sums find that amount in a single
    pass, regardless of the number of clipping iterations.
    """
    amount = F.col("amount")
    threshold = F.col("ceiling")
    purchases = payments.filter((amount >= 0) & F.col("client_id").isNotNull())
    histogram = purchases.groupBy("client_id", amount).count()
    running_moments = add_running_columns(
        histogram, ["client_id"], ["amount"], sums=moment_terms(amount, F.col("count"))
    )

    # Keep one row per amount above its threshold; of the remaining amounts, keep only the highest.
    candidates = stage(
        with_baseline(running_moments)
        .groupBy(
            "client_id",
            F.when(amount > threshold, F.struct(amount, threshold)).alias("clip"),
        )
        .agg(F.max(F.struct("n", "mean", "stddev", amount)).alias("rest"))
    )
    baselines = candidates.groupBy("client_id").agg(
        F.max("rest.n").alias("purchase_count"),
        F.max(F.when(F.isnull("clip"), F.col("rest"))).alias("kept"),
    )
    cutoffs = baselines.select("client_id", F.col("kept.amount").alias("max_kept"))
    is_removed = F.col("clip.amount") > F.col("max_kept")
    removed_df = (
        lookup_join(candidates, cutoffs, "client_id")
        .filter(is_removed)
        .select("client_id", "clip")
    )

    return baselines.join(
        _count_clipping_passes(removed_df), "client_id", "left"
    ).select(
        "client_id",
        "purchase_count",
        (F.col("purchase_count") - F.col("kept.n")).alias("removed_count"),
        F.coalesce("passes", F.lit(0)).alias("rounds"),
        F.col("kept.mean").alias("mean_amount"),
        F.col("kept.stddev").alias("stddev_amount"),
        F.col("kept.amount").alias("max_kept"),
    )


def _count_clipping_passes(removed_df: DataFrame) -> DataFrame:
    """Count each customer's clipping passes by folding over the removed amounts, largest first.

    The first amount not removed by the previous pass is the maximum of the next pass, and
    determines that pass's threshold.
    """
    numbered_df = add_row_numbers(
        removed_df, "place", [-F.col("clip.amount")], ["client_id"], after=-1
    )
    chunks = stage(
        numbered_df.groupBy(
            "client_id", F.floor(F.col("place") / AMOUNTS_PER_CHUNK).alias("chunk")
        ).agg(F.sort_array(F.collect_list("clip"), asc=False).alias("clips"))
    )

    def build_state(passes: Column, threshold: Column) -> Column:
        return F.struct(
            passes.alias("passes"), threshold.cast("decimal(28,2)").alias("ceiling")
        )

    def update_state(state: Column, clip: Column) -> Column:
        is_already_removed = clip.amount > state.ceiling
        return F.when(is_already_removed, state).otherwise(
            build_state(state.passes + 1, clip.ceiling)
        )

    folded_state = F.aggregate("clips", F.col("state"), update_state).alias("state")
    initial_state = build_state(F.lit(0), F.lit(None))
    first_chunks = chunks.filter(F.col("chunk") == 0)
    current_states = first_chunks.withColumn("state", initial_state).select(
        "client_id", folded_state
    )
    all_states = current_states
    for chunk_index in range(1, (chunks.agg(F.max("chunk")).first()[0] or 0) + 1):
        next_chunks = chunks.filter(F.col("chunk") == chunk_index).join(
            current_states, "client_id"
        )
        current_states = stage(next_chunks.select("client_id", folded_state))
        all_states = all_states.union(current_states)
    return all_states.groupBy("client_id").agg(F.max("state.passes").alias("passes"))
