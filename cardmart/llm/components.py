"""Connected components of an edge list, each labeled with its minimum node id."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.llm.corpus import materialize
from cardmart.operators.graph import connected_components
from cardmart.operators.joins import lookup_join

MAX_LINKS_IN_TASK = 1_000_000


def components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component_id`` for materialized edges (``source``, ``target``).

    Each partition first contracts its edges to star graphs, buffering about ``MAX_LINKS_IN_TASK``
    edges (16 MB) at a time. The stars are then merged across the cluster, regardless of their count.
    """
    contract_partition = partial(_contract_to_stars, max_links=MAX_LINKS_IN_TASK)
    star_edges = edges.select("source", "target").mapInArrow(
        contract_partition, "source long, target long"
    )
    labels = connected_components(star_edges)
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    return materialize(
        lookup_join(labels, component_ids, "component").select("node", "component_id")
    )


def local_connected_components(
    source: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the minimum node id in each one's component."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([source, target]), return_inverse=True
    )
    left, right = np.split(endpoint_indices, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return nodes, nodes[parent]


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], max_links: int
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each node to its component's root in the chunk, preserving connectivity."""
    for chunk in _chunk_batches(batches, max_links):
        source, target = (column.to_numpy() for column in chunk.columns)
        nodes, roots = local_connected_components(source, target)
        # A node whose only edge is a self-loop needs that edge to get a label.
        keep_mask = (nodes != roots) | np.isin(nodes, source[source == target])
        yield pa.record_batch(
            [nodes[keep_mask], roots[keep_mask]], names=["source", "target"]
        )


def _chunk_batches(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
