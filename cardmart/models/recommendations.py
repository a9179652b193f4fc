"""Merchant recommendations based on popularity within peer groups.

Each customer belongs to up to three peer groups: all customers, those with the same most frequent
in-store location, and those with the same top online merchant by TF-IDF. A merchant's score is a
conservative estimate of the share of peers who buy there, maximised over the customer's groups. A
customer's best merchants are at the top of their groups' rankings, so the exact top-k can be found
without scoring every customer-merchant pair.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmart.cleaning.transactions import IN_STORE, ONLINE
from cardmart.operators.joins import lookup_join
from cardmart.operators.ordering import add_row_numbers
from cardmart.operators.reshape import union_all
from cardmart.operators.survivors import get_most_frequent
from cardmart.payments.sequences import filter_purchases
from cardmart.sources.scratch import stage
from cardmart.star.dimensions import LOCATION

USER_ITEM_KEYS = ["client_id", "merchant_id"]


def recommend_merchants(
    payments: DataFrame, before: dt.date, top_k: int = 10
) -> DataFrame:
    """Recommend ``top_k`` unvisited merchants per customer from purchases prior to ``before``."""
    training_purchases = filter_purchases(payments, *USER_ITEM_KEYS).filter(
        F.col("ts").cast("date") < before
    )
    visits = stage(training_purchases.select(*USER_ITEM_KEYS, "use_chip", *LOCATION))
    online_visits = F.count_if(F.col("use_chip") == ONLINE).alias("online_visits")
    interactions = stage(visits.groupBy(*USER_ITEM_KEYS).agg(online_visits))
    peer_groups = stage(_assign_peer_groups(visits, interactions))

    # Visited merchants are filtered out later, so fetch one extra rank for each of them.
    extra_ranks = add_row_numbers(
        interactions.select(*USER_ITEM_KEYS),
        "place",
        ["merchant_id"],
        ["client_id"],
        top_k,
    )
    candidate_ranks = union_all(
        [
            peer_groups.withColumn(
                "place", F.explode(F.sequence(F.lit(1), F.lit(top_k)))
            ),
            extra_ranks.drop("merchant_id").join(peer_groups, "client_id"),
        ]
    )
    candidates = (
        lookup_join(
            candidate_ranks,
            _rank_merchants(interactions, peer_groups),
            ["peer_group", "place"],
        )
        .groupBy(*USER_ITEM_KEYS)
        .agg(F.max("score").alias("score"))
        .join(interactions, USER_ITEM_KEYS, "left_anti")
    )
    # Spark pushes the rank filter down, keeping only ``top_k`` rows per key before the shuffle.
    rank_window = Window.partitionBy("client_id").orderBy(
        F.desc("score"), "merchant_id"
    )
    ranked = candidates.withColumn("position", F.row_number().over(rank_window))
    recommendations = ranked.filter(F.col("position") <= top_k)
    return recommendations.select("client_id", "position", "merchant_id", "score")


def _assign_peer_groups(visits: DataFrame, interactions: DataFrame) -> DataFrame:
    """Assign customers to peer groups, returning one row per ``client_id`` and ``peer_group``."""
    clients = stage(interactions.select("client_id").distinct())
    top_locations = get_most_frequent(
        visits.filter(F.col("use_chip") == IN_STORE), "client_id", LOCATION
    )

    # TF-IDF weighting favours merchants that this customer uses often and few others use.
    idf = F.log(clients.count() / F.count("*")).alias("rarity")
    merchant_idf = interactions.groupBy("merchant_id").agg(idf)
    tf_idf_order = F.struct(F.col("online_visits") * F.col("rarity"), "merchant_id")
    top_online_merchants = (
        lookup_join(
            interactions.filter(F.col("online_visits") > 0), merchant_idf, "merchant_id"
        )
        .groupBy("client_id")
        .agg(F.max_by("merchant_id", tf_idf_order).alias("merchant_id"))
    )
    return union_all(
        df.select(
            "client_id", F.xxhash64(F.lit(group_type), *group_cols).alias("peer_group")
        )
        for group_type, df, group_cols in (
            ("everyone", clients, ()),
            ("town", top_locations, LOCATION),
            ("online", top_online_merchants, ["merchant_id"]),
        )
    )


def _rank_merchants(interactions: DataFrame, peer_groups: DataFrame) -> DataFrame:
    """Rank each peer group's merchants by ``score``, returning the rank as ``place``."""
    group_sizes = peer_groups.groupBy("peer_group").agg(F.count("*").alias("members"))
    buyer_counts = (
        interactions.join(peer_groups, "client_id")
        .groupBy("peer_group", "merchant_id")
        .count()
    )
    # Subtract one standard error so that a few buyers in a tiny group cannot dominate the ranking.
    score = (F.col("count") - F.sqrt("count")) / F.col("members")
    scored = lookup_join(buyer_counts, group_sizes, "peer_group").select(
        "peer_group", "merchant_id", score.alias("score")
    )
    return add_row_numbers(
        scored, "place", [-F.col("score"), "merchant_id"], ["peer_group"]
    )
