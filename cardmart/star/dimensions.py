"""The five dimensions. Surrogate keys run 1..N without gaps, in natural key order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions.calendar import day_name, month_name
from cardmart.operators.ordering import nulls_last, add_row_numbers
from cardmart.operators.survivors import get_most_frequent

CUSTOMER_ATTRIBUTES = (
    "gender",
    "birth_year",
    "birth_month",
    "current_age",
    "retirement_age",
    "address",
    "latitude",
    "longitude",
    "per_capita_income",
    "yearly_income",
    "total_debt",
    "credit_score",
    "num_credit_cards",
    "employment_status",
    "education_level",
)
LOCATION = ("merchant_city", "merchant_state")


def get_date_bounds(transactions: DataFrame) -> DataFrame:
    """Return one row with ``first_date`` and ``last_date``, both null if no row has a date."""
    return transactions.agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def calendar_columns(date_col: Column) -> list[Column]:
    """Return a date's attributes. The week is the ISO week, but the year is the calendar year."""
    day_of_week = F.weekday(date_col) + 1
    return [
        date_col.alias("full_date"),
        F.year(date_col).alias("year"),
        F.quarter(date_col).alias("quarter"),
        F.month(date_col).alias("month"),
        month_name(F.month(date_col)).alias("month_name"),
        F.weekofyear(date_col).alias("week_number"),
        F.dayofmonth(date_col).alias("day"),
        day_of_week.alias("day_of_week"),
        day_name(day_of_week).alias("day_name"),
        (day_of_week >= 6).alias("is_weekend"),
    ]


def dim_date(transactions: DataFrame) -> DataFrame:
    """Build one row per date from the first transaction to the last, including dates with none."""
    dates = get_date_bounds(transactions).select(
        F.posexplode(F.sequence("first_date", "last_date")).alias("offset", "date")
    )
    date_key = (F.col("offset") + 1).cast("bigint").alias("date_key")
    return dates.select(date_key, *calendar_columns(F.col("date")))


def customer_columns(users: DataFrame) -> DataFrame:
    """Project cleaned customers to the dimension schema, without surrogate keys."""
    return users.select(F.col("id").alias("customer_id"), *CUSTOMER_ATTRIBUTES)


def dim_customer(users: DataFrame) -> DataFrame:
    """Build the customer dimension, with one row per cleaned customer."""
    return add_row_numbers(customer_columns(users), "customer_key", ["customer_id"])


def card_columns(cards: DataFrame) -> DataFrame:
    """Project cleaned cards to the dimension schema, without surrogate keys."""
    return cards.withColumnRenamed("id", "card_id")


def dim_card(cards: DataFrame) -> DataFrame:
    """Build the card dimension, with one row per cleaned card number, so an id may repeat."""
    return add_row_numbers(
        card_columns(cards), "card_key", ["card_id", *nulls_last("card_number")]
    )


def merchant_locations(transactions: DataFrame) -> DataFrame:
    """Return the most frequent (city, state) pair for each merchant."""
    with_merchant = transactions.filter(F.col("merchant_id").isNotNull())
    return get_most_frequent(with_merchant, "merchant_id", LOCATION)


def dim_merchant(transactions: DataFrame) -> DataFrame:
    """Derive one row per merchant from the transactions, as there is no merchant source file."""
    return add_row_numbers(
        merchant_locations(transactions), "merchant_key", ["merchant_id"]
    )


def category_columns(categories: DataFrame) -> DataFrame:
    """Project cleaned categories to the dimension schema, without surrogate keys."""
    return categories.select(F.col("code").alias("mcc_code"), "description")


def dim_mcc(categories: DataFrame) -> DataFrame:
    """Build the MCC dimension, with one row per merchant category code."""
    return add_row_numbers(category_columns(categories), "mcc_key", ["mcc_code"])


def flag_leaked_cards(cards: DataFrame) -> DataFrame:
    """Return each ``card_id`` with ``is_leaked``, true if any of its numbers is on the dark web."""
    return cards.groupBy("card_id").agg(
        (F.count_if("card_on_dark_web") > 0).alias("is_leaked")
    )
