"""Customer-merchant purchase graph used for merchant similarity and community detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.sources.scratch import stage


def get_customer_merchant_pairs(transactions: DataFrame) -> DataFrame:
    """Stage and return the distinct (``client_id``, ``merchant_id``) pairs with a purchase."""
    purchases = transactions.filter(F.col("amount") > 0)
    return stage(purchases.select("client_id", "merchant_id").dropna().distinct())
