"""Community detection on the bipartite customer-merchant graph.

Uses label propagation to maximise bipartite modularity (Barber and Clark, 2009). Updates alternate
between the two sides; since no edge connects nodes on the same side, a whole side can be updated in
parallel. Between iterations, communities that are mutual best matches are merged. The algorithm is
deterministic.

Node-level tables are hinted to use sort-merge joins. Their files are small enough that Spark would
otherwise collect and broadcast them several times per iteration.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.network.patronage import get_customer_merchant_pairs
from cardmart.operators.graph import Adjacency
from cardmart.operators.joins import shuffle_if_large
from cardmart.operators.reshape import union_all
from cardmart.sources.scratch import iterations, stage

MAX_BROADCAST_COMMUNITIES = 50_000


class _CommunityAssignment(NamedTuple):
    """The ``community`` of each customer and merchant.

    ``votes`` holds each merchant's edge count per customer community.
    """

    customers: DataFrame
    merchants: DataFrame
    votes: DataFrame


def detect_merchant_communities(
    transactions: DataFrame, min_gain: float = 0.005
) -> DataFrame:
    """Assign a ``community_id`` to every customer and merchant with a purchase.

    Stops once an iteration improves modularity by no more than ``min_gain``.
    """
    edges = get_customer_merchant_pairs(transactions)
    edge_count = edges.count()
    customers, merchants = (
        stage(
            edges.groupBy(F.col(id_col).alias("node")).agg(F.count("*").alias("degree"))
        )
        for id_col in edges.columns
    )
    with (
        _build_incoming_adjacency(
            merchants, edges.toDF("source", "target")
        ) as to_merchants,
        _build_incoming_adjacency(
            customers, edges.toDF("target", "source")
        ) as to_customers,
        iterations(edges.sparkSession) as run_iteration,
    ):

        def propagate_labels(merchants: DataFrame) -> _CommunityAssignment:
            customers = _assign_best_communities(
                _count_community_links(to_customers, merchants), merchants, edge_count
            )
            link_counts = stage(_count_community_links(to_merchants, customers))
            return _CommunityAssignment(
                customers,
                _assign_best_communities(link_counts, customers, edge_count),
                link_counts,
            )

        def merge_and_propagate(previous: _CommunityAssignment) -> _CommunityAssignment:
            return propagate_labels(
                _merge_communities(
                    previous.votes, previous.customers, previous.merchants, edge_count
                )
            )

        # Propagate twice without merging first, so that there are communities to compare.
        assignment = run_iteration(
            propagate_labels,
            run_iteration(
                propagate_labels, merchants.withColumn("community", F.col("node"))
            ).merchants,
        )
        previous_modularity, modularity = -math.inf, _compute_modularity(
            assignment, edge_count
        )
        while modularity - previous_modularity > min_gain:
            assignment = run_iteration(merge_and_propagate, assignment)
            previous_modularity, modularity = modularity, _compute_modularity(
                assignment, edge_count
            )

        nodes_by_type = {
            "customer": assignment.customers,
            "merchant": assignment.merchants,
        }
        nodes = union_all(
            df.withColumn("node_type", F.lit(node_type))
            for node_type, df in nodes_by_type.items()
        )
        return stage(
            nodes.selectExpr(
                "node_type", "node AS node_id", "degree", "community AS community_id"
            )
        )


def _compute_modularity(assignment: _CommunityAssignment, edge_count: int) -> float:
    """Compute modularity from exact integer sums, so that convergence is deterministic."""
    merchant_labels = assignment.merchants.hint("merge")
    internal_links = assignment.votes.join(
        merchant_labels, ["node", "community"], "left_semi"
    )
    links_and_degrees = union_all(
        [internal_links.drop("degree"), assignment.customers, assignment.merchants]
    )
    community_totals = links_and_degrees.groupBy("community").agg(
        F.sum("links").alias("links"),
        F.sum("degree").cast("decimal(18,0)").alias("volume"),
    )
    internal_edge_count, sum_of_squares = community_totals.agg(
        F.sum("links"), F.sum(F.col("volume") * F.col("volume"))
    ).first()
    return (
        internal_edge_count / edge_count - int(sum_of_squares) / (2 * edge_count) ** 2
        if edge_count
        else 0
    )


def _build_incoming_adjacency(nodes: DataFrame, edges: DataFrame) -> Adjacency:
    """Build the adjacency of edges into ``nodes``, annotated with each target's ``degree``."""
    return Adjacency(
        stage(edges.join(nodes.toDF("target", "degree").hint("merge"), "target"))
    )


def _count_community_links(graph: Adjacency, source_nodes: DataFrame) -> DataFrame:
    """Count each target node's ``links`` to each community of ``source_nodes``."""
    messages = graph.send(source_nodes.select("node", "community"))
    return messages.groupBy("node", "degree", "community").agg(
        F.count("*").alias("links")
    )


def _compute_community_volumes(nodes: DataFrame) -> DataFrame:
    """Compute and stage each community's volume (the sum of its node degrees)."""
    volumes = nodes.groupBy("community").agg(
        F.sum("degree").cast("double").alias("volume")
    )
    return shuffle_if_large(stage(volumes), MAX_BROADCAST_COMMUNITIES)


def _assign_best_communities(
    link_counts: DataFrame, source_nodes: DataFrame, edge_count: int
) -> DataFrame:
    """Assign each node to the community that maximises its observed minus expected links."""
    modularity_gain = F.col("links") - F.col("degree") * F.col("volume") / edge_count
    candidates = link_counts.join(_compute_community_volumes(source_nodes), "community")
    best_community = F.max_by(
        "community", F.struct(modularity_gain, "community")
    ).alias("community")
    return stage(candidates.groupBy("node", "degree").agg(best_community))


def _merge_communities(
    link_counts: DataFrame, customers: DataFrame, merchants: DataFrame, edge_count: int
) -> DataFrame:
    """Merge community pairs where that increases modularity and return the relabelled merchants."""
    volumes = _compute_community_volumes(customers.unionByName(merchants))
    merchant_labels = merchants.select("node", F.col("community").alias("other"))
    symmetric_pairs = F.array(
        F.struct("community", "other"),
        F.struct(F.col("other").alias("community"), F.col("community").alias("other")),
    )
    volume_product = F.col("volume") * F.col("other_volume")
    best_matches = stage(
        link_counts.join(merchant_labels.hint("merge"), "node")
        .filter(F.col("community") != F.col("other"))
        .select(F.inline(symmetric_pairs), "links")
        .groupBy("community", "other")
        .agg(F.sum("links").alias("links"))
        .join(volumes, "community")
        .join(volumes.toDF("other", "other_volume"), "other")
        .filter(F.col("links") > volume_product / (2 * edge_count))
        .groupBy("community")
        .agg(
            F.max_by(
                "other", F.struct(F.col("links") / F.sqrt(volume_product), "other")
            ).alias("other")
        )
    )
    mutual_matches = best_matches.join(
        best_matches.toDF("other", "community").hint("merge"), ["community", "other"]
    )
    merged = merchants.join(mutual_matches.hint("merge"), "community", "left")
    return merged.select(
        "node", "degree", F.least("community", "other").alias("community")
    )
