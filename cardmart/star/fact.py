"""The transaction fact table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.cleaning.transactions import is_refund
from cardmart.operators.ordering import add_row_numbers_by_file_position
from cardmart.sources.scratch import stage
from cardmart.star.dimensions import LOCATION

DIMENSION_KEYS = ("date_key", "customer_key", "card_key", "merchant_key", "mcc_key")


@dataclass(frozen=True)
class Dimensions:
    """The five dimension tables of the star schema."""

    dates: DataFrame
    customers: DataFrame
    cards: DataFrame
    merchants: DataFrame
    categories: DataFrame


def fact_transactions(
    transactions: DataFrame, dimensions: Dimensions, after: int = 0
) -> DataFrame:
    """Build one fact per cleaned transaction and matching card, keyed from ``after`` + 1.

    Keys have no gaps. A row with no match in a dimension is kept, with a null foreign key.

    ``transactions`` must be a scan of stored Parquet files. Surrogate keys come from each row's
    file position, so the largest table is neither sorted nor copied to number it, and task retries
    produce the same keys. Only the rare extra facts, for card ids with several card numbers, are
    staged to give them a file position of their own.
    """
    transactions = transactions.drop(*LOCATION)
    cards = dimensions.cards.select("card_id", "card_key")
    duplicate_cards = stage(_find_duplicate_cards(cards))
    extra_facts = stage(
        transactions.join(duplicate_cards.toDF("card_id", "further_key"), "card_id")
    )
    facts = (
        add_row_numbers_by_file_position("place", transactions, extra_facts)
        .join(cards.join(duplicate_cards, "card_key", "left_anti"), "card_id", "left")
        .withColumn("card_key", F.coalesce("further_key", "card_key"))
    )
    return lookup_dimension_keys(facts, dimensions).select(
        (F.col("place") + after).alias("transaction_key"),
        F.col("id").alias("transaction_id"),
        *DIMENSION_KEYS,
        "amount",
        is_refund().alias("is_refund"),
        "use_chip",
        "zip",
        "errors",
    )


def lookup_dimension_keys(transactions: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the surrogate keys of the four dimensions whose natural keys are unique.

    Spark broadcasts a dimension if its size on disk allows. The others use a shuffle join, where
    adaptive query execution splits partitions skewed by hot keys or nulls.
    """
    key_lookups = {
        "client_id": dimensions.customers.select("customer_id", "customer_key"),
        "merchant_id": dimensions.merchants.select("merchant_id", "merchant_key"),
        "date": dimensions.dates.select("full_date", "date_key"),
        "mcc": dimensions.categories.select("mcc_code", "mcc_key"),
    }
    for join_key, lookup_df in key_lookups.items():
        transactions = transactions.join(
            lookup_df.toDF(join_key, lookup_df.columns[1]), join_key, "left"
        )
    return transactions


def build_natural_key_facts(
    transactions: DataFrame, duplicate_card_ids: DataFrame
) -> DataFrame:
    """Return cleaned transactions at the grain of the fact table, keeping their natural keys.

    A row appears once for each card with its ``card_id``, or once if there is none, so only the ids
    from ``find_duplicate_card_ids`` need to be joined. Reports that expose no surrogate key get the
    same results from this as from the fact table.
    """
    return transactions.join(duplicate_card_ids, "card_id", "left").withColumn(
        "is_refund", is_refund()
    )


def find_duplicate_card_ids(cards: DataFrame) -> DataFrame:
    """Stage and return the ``card_id`` of every card that shares its id with another."""
    card_ids = stage(cards.select("card_id"))
    duplicate_ids = card_ids.groupBy("card_id").count().filter(F.col("count") > 1)
    return stage(card_ids.join(duplicate_ids, "card_id", "left_semi"))


def _find_duplicate_cards(cards: DataFrame) -> DataFrame:
    """Return the ``card_id`` and ``card_key`` of every card after the first with the same id."""
    # Keys are assigned in id order, so a duplicate directly follows a card with the same id.
    shifted_cards = cards.withColumn("card_key", F.col("card_key") + 1)
    return cards.join(shifted_cards, ["card_id", "card_key"], "left_semi")
