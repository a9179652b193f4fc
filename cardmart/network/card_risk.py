"""Merchant risk analysis based on where leaked cards were used."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.operators.graph import Adjacency
from cardmart.operators.joins import lookup_join
from cardmart.operators.reshape import union_all
from cardmart.sources.scratch import iterations, stage
from cardmart.star.dimensions import flag_leaked_cards

MIN_LEAKED_CARDS = 3

DAMPING_FACTOR = 0.85
# Each iteration is two PageRank steps: cards to merchants, then merchants to cards.
NUM_ITERATIONS = 10
ITERATIONS_PER_STAGE = 3


def common_points_of_purchase(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return merchants with at least ``MIN_LEAKED_CARDS`` and their lift over the base leak rate."""
    card_flags = stage(flag_leaked_cards(cards))
    edges = stage(_build_card_merchant_edges(transactions))
    used_cards = lookup_join(card_flags, edges.select("card_id").distinct(), "card_id")
    base_rate = used_cards.agg(
        F.try_divide(F.count_if("is_leaked"), F.count("*"))
    ).scalar()

    merchant_counts = (
        edges.join(card_flags, "card_id")
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("card_count"),
            F.count_if("is_leaked").alias("leaked_cards"),
        )
    )
    leaked_share = F.col("leaked_cards") / F.col("card_count")
    return merchant_counts.filter(
        F.col("leaked_cards") >= MIN_LEAKED_CARDS
    ).withColumns(
        {
            "leaked_share": leaked_share,
            "lift": leaked_share / base_rate,
            "expected_leaked": F.col("card_count") * base_rate,
        }
    )


def merchant_risk_propagation(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Run 20 steps of personalised PageRank on the card-merchant graph, seeded by leaked cards.

    The graph is bipartite, so one side's scores at two consecutive steps depend only on the other
    side's scores one step before each. Tracking both, as ``earlier`` and ``later``, lets each step
    traverse the edges in one direction instead of two.
    """
    edges = stage(_build_card_merchant_edges(transactions))
    leaked_cards = flag_leaked_cards(cards).filter("is_leaked")
    card_nodes = stage(
        lookup_join(edges.groupBy("card_id").count(), leaked_cards, "card_id", "left")
    )
    card_nodes = card_nodes.toDF("node", "degree", "is_seed")
    initial_score = F.when(
        F.col("is_seed"), 1 / max(card_nodes.filter("is_seed").count(), 1)
    ).otherwise(0.0)
    restart_score = initial_score * (1 - DAMPING_FACTOR)
    seed_restarts = card_nodes.filter("is_seed").select(
        "node", restart_score.alias("earlier"), restart_score.alias("later")
    )

    def propagate_scores(
        graph: Adjacency, scores: DataFrame, *extra_messages: DataFrame
    ) -> DataFrame:
        contributions = {
            name: DAMPING_FACTOR * F.col(name) / F.col("degree")
            for name in ("earlier", "later")
        }
        messages = union_all(
            [graph.send(scores.withColumns(contributions)), *extra_messages]
        )
        return messages.groupBy("node").agg(
            F.count("degree").alias("degree"),
            *(F.sum(name).alias(name) for name in contributions),
        )

    card_scores = card_nodes.select(
        "node", "degree", initial_score.alias("earlier"), restart_score.alias("later")
    )
    with (
        Adjacency(edges.toDF("source", "target")) as to_merchants,
        Adjacency(edges.toDF("target", "source")) as to_cards,
        iterations(edges.sparkSession) as run_iteration,
    ):
        for remaining_iterations in reversed(range(NUM_ITERATIONS)):
            merchant_scores = propagate_scores(to_merchants, card_scores)
            if remaining_iterations % ITERATIONS_PER_STAGE == 0:
                merchant_scores = run_iteration(stage, merchant_scores)
            card_scores = propagate_scores(to_cards, merchant_scores, seed_restarts)
        card_scores, merchant_scores = stage(card_scores), stage(merchant_scores)

    return (
        card_scores.select(F.lit("card"), "node", "degree", "earlier")
        .union(merchant_scores.select(F.lit("merchant"), "node", "degree", "later"))
        .toDF("node_type", "node_id", "degree", "risk_score")
    )


def _build_card_merchant_edges(transactions: DataFrame) -> DataFrame:
    return transactions.select("card_id", "merchant_id").dropna().distinct()
