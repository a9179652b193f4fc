"""Matching of refunds to their original purchases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions.calendar import (
    SECONDS_PER_DAY,
    to_epoch_seconds,
    floor_to_interval,
)
from cardmart.operators.joins import lookup_join
from cardmart.operators.ordering import add_running_columns
from cardmart.operators.reshape import union_all
from cardmart.sources.scratch import stage

REFUND_WINDOW_SECONDS = 60 * SECONDS_PER_DAY
ACCOUNT_KEYS = ["card_id", "merchant_id"]

# Keys with up to this many purchases are joined directly; skewed keys use the block search.
MAX_DIRECT_PURCHASES = 128
# The block search buckets time into blocks of 2^0, 2^4, ... 2^20 seconds.
BLOCK_BITS = (0, 4, 8, 12, 16, 20)


def refund_matching(payments: DataFrame) -> DataFrame:
    """Return every refund with the purchase that it most likely reverses, if any.

    The match is the latest purchase in the preceding 60 days, on the same card and at the same
    merchant, whose amount is at least the refund amount.
    """
    second, amount = F.col("second"), F.col("amount")
    staged_payments = stage(
        payments.select(
            *ACCOUNT_KEYS,
            to_epoch_seconds(F.col("ts")).alias("second"),
            "transaction_id",
            amount,
        )
    )
    refunds = staged_payments.filter(amount < 0).select(
        *ACCOUNT_KEYS,
        second.alias("refund_second"),
        F.col("transaction_id").alias("refund_id"),
        (-amount).alias("refund_amount"),
    )
    time_ranges = refunds.groupBy(*ACCOUNT_KEYS).agg(
        (F.min("refund_second") - REFUND_WINDOW_SECONDS).alias("since"),
        F.max("refund_second").alias("until"),
    )
    purchases = stage(
        lookup_join(staged_payments.filter(amount > 0), time_ranges, ACCOUNT_KEYS)
        .filter(second.between(F.col("since"), F.col("until")))
        .select(
            *ACCOUNT_KEYS, F.struct(second, "transaction_id", amount).alias("purchase")
        )
    )

    skewed_keys = stage(
        purchases.groupBy(*ACCOUNT_KEYS)
        .count()
        .filter(F.col("count") > MAX_DIRECT_PURCHASES)
    )
    if skewed_keys.isEmpty():
        return _select_latest_candidate(refunds.join(purchases, ACCOUNT_KEYS, "left"))
    direct_candidates = lookup_join(
        refunds,
        purchases.join(skewed_keys, ACCOUNT_KEYS, "left_anti"),
        ACCOUNT_KEYS,
        "left",
    )
    skewed_dfs = (
        df.join(skewed_keys, ACCOUNT_KEYS, "left_semi") for df in (refunds, purchases)
    )
    return _select_latest_candidate(
        direct_candidates.unionByName(_find_candidates_by_block(*skewed_dfs))
    )


def _find_candidates_by_block(refunds: DataFrame, purchases: DataFrame) -> DataFrame:
    """Find a few dozen candidates per refund, including the best match, without an all-pairs join.

    Each refund's lookback window is covered by aligned time blocks: short ones near the refund and
    longer ones further back. Within a block, rows are sorted by descending amount, so the running
    maximum at a refund row is the block's latest purchase with a large enough amount.
    """
    purchase_blocks = purchases.select(
        *ACCOUNT_KEYS,
        F.inline(
            F.array(
                *(_block(b, F.shiftright("purchase.second", b)) for b in BLOCK_BITS)
            )
        ),
        (-F.col("purchase.amount")).alias("rank"),
        "purchase",
    )
    refund_blocks = refunds.select(
        "*",
        F.inline(_covering_blocks(F.col("refund_second"))),
        (-F.col("refund_amount")).alias("rank"),
    )
    running_max_df = add_running_columns(
        union_all([purchase_blocks, refund_blocks]),
        [*ACCOUNT_KEYS, "bits", "block"],
        ["rank", "refund_id", F.col("purchase.transaction_id")],
        maxima={"latest": F.col("purchase")},
    )
    candidates = running_max_df.dropna(subset=["refund_id", "latest"])
    return candidates.select(*refunds.columns, F.col("latest").alias("purchase"))


def _block(bits: int, number: Column) -> Column:
    return F.struct(F.lit(bits).alias("bits"), number.alias("block"))


def _covering_blocks(second: Column) -> Column:
    """Return the time blocks that cover the refund window, ending exactly at ``second`` inclusive."""
    end = second + 1

    def build_level_blocks(bits: int, parent_bits: int | None) -> Column:
        start = (
            second - REFUND_WINDOW_SECONDS
            if parent_bits is None
            else floor_to_interval(end, 2**parent_bits)
        )
        start_block = F.shiftright(start, bits)
        end_block = F.shiftright(end, bits)
        return F.transform(
            F.array_remove(F.sequence(start_block, end_block), end_block),
            lambda n: _block(bits, n),
        )

    return F.concat(*map(build_level_blocks, BLOCK_BITS, [*BLOCK_BITS[1:], None]))


def _select_latest_candidate(candidates: DataFrame) -> DataFrame:
    """Select the latest eligible purchase from each refund's candidates."""
    purchase = F.col("purchase")
    refund_second = F.col("refund_second")
    is_eligible = (refund_second - purchase.second).between(
        0, REFUND_WINDOW_SECONDS
    ) & (purchase.amount >= F.col("refund_amount"))
    matches = candidates.groupBy("refund_id", "refund_amount", refund_second).agg(
        F.max(F.when(is_eligible, purchase)).alias("purchase")
    )
    days_between = (
        floor_to_interval(refund_second, SECONDS_PER_DAY)
        - floor_to_interval(purchase.second, SECONDS_PER_DAY)
    ) / SECONDS_PER_DAY
    match_kind = F.when(purchase.isNull(), "none").when(
        purchase.amount == F.col("refund_amount"), "full"
    )
    return matches.select(
        "refund_id",
        "refund_amount",
        purchase.transaction_id.alias("purchase_id"),
        purchase.amount.alias("purchase_amount"),
        days_between.cast("int").alias("days_between"),
        match_kind.otherwise("partial").alias("match_kind"),
    )
