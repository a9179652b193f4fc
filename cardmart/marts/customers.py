"""Customer marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.cleaning.transactions import IN_STORE, ONLINE, has_error
from cardmart.functions.money import ratio, total
from cardmart.marts.measures import (
    sum_amount_where,
    average_purchase,
    percent_of_transactions,
    refunded_amount,
    summarize,
)
from cardmart.operators.baselines import moment_sums, with_baseline
from cardmart.operators.joins import lookup_join

DEMOGRAPHIC_COLUMNS = (
    "gender",
    "current_age",
    "employment_status",
    "education_level",
    "yearly_income",
    "total_debt",
    "credit_score",
)
CREDIT = "Credit"
CARD_TYPES = {
    "credit_cards": CREDIT,
    "debit_cards": "Debit",
    "prepaid_cards": "Debit (Prepaid)",
}
FLAG_REASONS = ("Dark Web Card", "Transaction Error", "High Value Outlier")


def customer_ltv(fact: DataFrame, customers: DataFrame, dates: DataFrame) -> DataFrame:
    """Return lifetime value, demographics and activity dates per customer with a dated transaction."""
    dated_facts = fact.join(
        dates.select("date_key", F.col("full_date").alias("date")), "date_key"
    )
    return compute_lifetime_value(dated_facts, customers, on="customer_key")


def compute_lifetime_value(
    facts: DataFrame, customers: DataFrame, on: str
) -> DataFrame:
    """Compute ``customer_ltv`` from facts with a ``date`` column and the customer join key ``on``.

    Refunds are reported separately and are not subtracted from lifetime spend.
    """
    summary = summarize(
        facts.filter(F.col("date").isNotNull()),
        on,
        first_transaction_date=F.min("date"),
        last_transaction_date=F.max("date"),
    )
    return summary.join(customers, on).select(
        "customer_id",
        *DEMOGRAPHIC_COLUMNS,
        "total_transactions",
        F.col("gross_revenue").alias("lifetime_spend"),
        refunded_amount().alias("total_refunded"),
        average_purchase(),
        "first_transaction_date",
        "last_transaction_date",
    )


def customer_channel(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Return online and in-store usage per customer.

    The two percentages sum to less than 100 if any transactions have an unknown channel.
    """
    is_online = F.col("use_chip") == ONLINE
    is_in_store = F.col("use_chip") == IN_STORE
    summary = summarize(
        fact,
        "customer_key",
        online_transactions=F.count_if(is_online),
        instore_transactions=F.count_if(is_in_store),
        online_spend=sum_amount_where(is_online),
        instore_spend=sum_amount_where(is_in_store),
    )
    return summary.join(customers, "customer_key").select(
        "customer_id",
        "online_transactions",
        "instore_transactions",
        "online_spend",
        "instore_spend",
        percent_of_transactions("online_transactions").alias("online_pct"),
        percent_of_transactions("instore_transactions").alias("instore_pct"),
    )


def customer_cards(customers: DataFrame, cards: DataFrame) -> DataFrame:
    """Return card counts, card types and credit limits per customer.

    Includes expired cards and customers with no cards.
    """
    card_summary = cards.groupBy(F.col("client_id").alias("customer_id")).agg(
        F.count("*").alias("total_cards"),
        F.count_if("has_chip").alias("cards_with_chip"),
        F.count_if("card_on_dark_web").alias("dark_web_cards"),
        ratio(total("credit_limit"), F.count("credit_limit")).alias("avg_credit_limit"),
        total("credit_limit").alias("total_credit_limit"),
        *(
            F.count_if(F.col("card_type") == card_type).alias(name)
            for name, card_type in CARD_TYPES.items()
        ),
    )
    count_columns = ["total_cards", "cards_with_chip", "dark_web_cards", *CARD_TYPES]
    return (
        customers.select("customer_id")
        .join(card_summary, "customer_id", "left")
        .fillna(0, count_columns)
    )


def compute_spend_baselines(facts: DataFrame, key: str) -> DataFrame:
    """Compute the spend baseline for each ``key`` with at least one non-refund transaction."""
    purchases = facts.filter(~F.col("is_refund"))
    return with_baseline(purchases.groupBy(key).agg(*moment_sums(F.col("amount"))))


def flag_reason(is_leaked: Column) -> Column:
    """Return the first matching flag reason, or null. Requires the customer's ``ceiling`` column."""
    conditions = (is_leaked, has_error(), F.col("amount") > F.col("ceiling"))
    return F.coalesce(*map(F.when, conditions, FLAG_REASONS)).alias("flag_reason")


def suspicious_transactions(
    fact: DataFrame, customers: DataFrame, cards: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return transactions on a leaked card, with an error, or far above the customer's baseline.

    Only transactions with a date, a known card and a known customer with at least one purchase are
    evaluated. The baseline covers all of the customer's purchases, including the one evaluated.
    """
    baselines = compute_spend_baselines(fact, "customer_key").join(
        customers, "customer_key"
    )
    baselines = baselines.select("customer_key", "customer_id", "mean", "ceiling")
    # Most cards are known not to be leaked. Excluding them keeps this side of the join small.
    possibly_leaked_cards = cards.filter(
        ~F.col("card_on_dark_web").eqNullSafe(False)
    ).select("card_key", F.struct("card_on_dark_web").alias("uncleared"))
    dark_web_flag = F.col("uncleared.card_on_dark_web")
    on_dark_web = F.when(F.isnull("uncleared"), False).otherwise(dark_web_flag)

    facts_with_card = fact.filter(F.col("card_key").isNotNull()).join(
        possibly_leaked_cards, "card_key", "left"
    )
    eligible_facts = lookup_join(facts_with_card, baselines, "customer_key").join(
        dates, "date_key"
    )
    return eligible_facts.select(
        "transaction_id",
        "customer_id",
        "card_key",
        "full_date",
        "amount",
        F.col("mean").alias("customer_avg_amount"),
        "use_chip",
        "errors",
        on_dark_web.alias("card_on_dark_web"),
        flag_reason(on_dark_web),
    ).filter(F.col("flag_reason").isNotNull())
