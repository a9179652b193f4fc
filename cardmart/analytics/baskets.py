"""Market basket analysis of merchant categories."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.calendar import month_start
from cardmart.operators.joins import lookup_join
from cardmart.sources.scratch import stage


def mine_category_association_rules(
    transactions: DataFrame, min_support_pct: int = 1
) -> DataFrame:
    """Mine association rules between merchant categories with FP-Growth.

    A basket is the set of MCCs that one customer bought from in one month. Each multi-item set
    found in at least ``min_support_pct`` percent of baskets yields one rule per item, with that
    item as the consequent.
    """
    basket_keys = ["client_id", "month"]
    items = stage(
        transactions.filter(F.col("amount") > 0)
        .select("client_id", month_start(F.col("date")).alias("month"), "mcc")
        .dropna()
        .distinct()
    )
    num_baskets = max(items.select(*basket_keys).distinct().count(), 1)
    min_count = -(-num_baskets * min_support_pct // 100)

    # Infrequent MCCs cannot appear in a frequent itemset. Pruning them first bounds basket size.
    frequent_mccs = (
        items.groupBy("mcc").count().filter(F.col("count") >= min_count).select("mcc")
    )
    baskets = lookup_join(items, frequent_mccs, "mcc").groupBy(*basket_keys)
    baskets = stage(baskets.agg(F.collect_list("mcc").alias("items")).select("items"))
    # Subtract 0.5 from the count so that floating-point error cannot shift the support threshold.
    min_support = (min_count - 0.5) / max(baskets.count(), min_count)
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    sorted_itemsets = stage(
        itemsets.select(F.sort_array("items").alias("codes"), "freq")
    )

    rules = (
        sorted_itemsets.toDF("codes", "basket_count")
        .filter(F.size("codes") > 1)
        .withColumn("consequent", F.explode("codes"))
        .withColumn("given", F.array_remove("codes", F.col("consequent")))
        .withColumn("implied", F.array("consequent"))
        .join(sorted_itemsets.toDF("given", "given_count"), "given")
        .join(sorted_itemsets.toDF("implied", "implied_count"), "implied")
    )
    confidence = F.col("basket_count") / F.col("given_count")
    return rules.select(
        F.array_join(F.col("given").cast("array<string>"), ",").alias("antecedent"),
        "consequent",
        "basket_count",
        (F.col("basket_count") / num_baskets).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("implied_count") / num_baskets)).alias("lift"),
    )
