"""Graph algorithms built on joins and aggregations, without collecting neighbours into one row."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.operators.ordering import SLICES_PER_PARTITION, get_rows_per_slice
from cardmart.operators.reshape import union_all
from cardmart.sources.scratch import iterations, stage

HOPS_PER_STAGE = 6


class Adjacency:
    """Directed edges (``source``, ``target``, ...) partitioned for iterative message passing.

    The edges are partitioned, sorted and cached once, so each iteration shuffles only the messages.
    The edges of a hub (a high-degree node) are salted across several shards, and its message is
    replicated to each. Cached partitions lost with an executor are recomputed from ``edges``, which
    must be materialized.
    """

    def __init__(self, edges: DataFrame):
        edge_count = edges.count()
        shard_size = get_rows_per_slice(edges.sparkSession, edge_count)
        shard_counts = edges.groupBy("source").agg(
            F.ceil(F.count("*") / shard_size).alias("_shards")
        )
        # A hub has more than shard_size edges, so there are at most a few hubs per partition.
        hubs = stage(shard_counts.filter(F.col("_shards") > 1))
        self._hubs = None if hubs.isEmpty() else F.broadcast(hubs)

        self._key = ["source"]
        if self._hubs is not None:
            self._key.append("_shard")
            shard_id = F.pmod(F.xxhash64("target"), F.coalesce("_shards", F.lit(1)))
            edges = edges.join(self._hubs, "source", "left").withColumn(
                "_shard", shard_id
            )
        num_partitions = round(edge_count / (shard_size * SLICES_PER_PARTITION))
        partitioned_edges = edges.drop("_shards").repartition(
            max(num_partitions, 1), *self._key
        )
        self._edges = partitioned_edges.sortWithinPartitions(*self._key)

    def __enter__(self) -> Adjacency:
        self._edges.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._edges.unpersist()

    def send(self, messages: DataFrame) -> DataFrame:
        """Emit each node's row once per outgoing edge, with ``node`` set to the edge's target."""
        outgoing = messages.withColumnRenamed("node", "source")
        if self._hubs is not None:
            shard_ids = F.sequence(F.lit(0), F.coalesce("_shards", F.lit(1)) - 1)
            outgoing = outgoing.join(self._hubs, "source", "left")
            outgoing = outgoing.withColumn("_shard", F.explode(shard_ids))
        # Force a sort-merge join: messages compress so well that Spark would always broadcast them.
        delivered = self._edges.join(outgoing.hint("merge"), self._key).drop(
            *self._key, "_shards"
        )
        return delivered.withColumnRenamed("target", "node")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Convert undirected edges (``source``, ``target``) to directed edges in both directions."""
    forward_edges = edges.select("source", "target")
    return forward_edges.union(forward_edges.select("target", "source"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, identified by a member node.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each node is mapped to the node
    with the lowest hash among itself and its neighbours. This shrinks even a long chain by a
    constant factor, so a logarithmic number of iterations over a shrinking edge set leaves one node
    per component.
    """
    mappings = []
    with iterations(edges.sparkSession) as run_iteration:
        edges = run_iteration(stage, edges.select("source", "target"))
        for salt in itertools.count():
            mappings.append(stage(_find_min_neighbours(edges, salt)))
            edges = run_iteration(stage, _contract_edges(edges, mappings[-1]))
            if edges.isEmpty():
                break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined_df = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = joined_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return stage(labels)


def _find_min_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    candidates = symmetrize_edges(edges).select(
        F.col("source").alias("node"),
        F.explode(F.array("source", "target")).alias("choice"),
    )
    representative = F.min_by("choice", F.xxhash64(F.lit(salt), "choice")).alias(
        "component"
    )
    return candidates.groupBy("node").agg(representative)


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped_df = edges.join(mapping.toDF("source", "a"), "source")
    mapped_df = mapped_df.join(mapping.toDF("target", "b"), "target").filter(
        F.col("a") != F.col("b")
    )
    return (
        mapped_df.select(F.least("a", "b"), F.greatest("a", "b"))
        .toDF("source", "target")
        .distinct()
    )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from any source to each ``node`` reachable by directed edges.

    ``sources`` has ``node`` and ``origin`` columns; ties in distance go to the lowest origin. This
    is a multi-source breadth-first search that carries only its frontier between stages.
    """
    nodes = union_all(
        [edges.select(F.col("target").alias("node")), sources.select("node")]
    )
    # Zero-length self-loops preserve a node's distance while its neighbours are visited.
    self_loops = (
        nodes.distinct()
        .select("node", "node", F.lit(0))
        .toDF("source", "target", "length")
    )
    weighted_edges = stage(
        edges.select("source", "target", F.lit(1).alias("length")).union(self_loops)
    )

    def select_nearest(candidates: DataFrame) -> DataFrame:
        nearest_df = candidates.groupBy("node").agg(
            F.min(F.struct("hops", "origin")).alias("best")
        )
        return nearest_df.select("node", "best.*")

    hops, length = F.col("hops"), F.col("length")
    frontier = stage(select_nearest(sources.withColumn("hops", F.lit(0))))
    visited_dfs, distance = [frontier], 0
    with Adjacency(weighted_edges) as graph:
        while not frontier.isEmpty():
            reached = frontier
            for _ in range(HOPS_PER_STAGE):
                messages = graph.send(reached).filter(
                    (length == 0) | (hops == distance)
                )
                reached = select_nearest(messages.withColumn("hops", hops + length))
                distance += 1
            visited_dfs.append(
                stage(reached.join(union_all(visited_dfs), "node", "left_anti"))
            )
            frontier = visited_dfs[-1].filter(hops == distance)
    return union_all(visited_dfs)
