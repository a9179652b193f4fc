import collections
import random

import pytest

from cardmart.network import communities
from cardmart.operators.graph import (
    Adjacency,
    symmetrize_edges,
    connected_components,
    find_nearest_sources,
)
from cardmart.sources.scratch import stage
from tests.builders import make_df
from tests.plans import get_executed_plan, plans_written

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.fixture(scope="module")
def edges() -> list[tuple[int, int]]:
    """Return an edge list with a long chain, a high-degree hub, random edges and a self-loop."""
    rng = random.Random(4)
    chain = [(node, node + 1) for node in range(20)]
    hub = [(100, spoke) for spoke in range(101, 300)]
    random_edges = [(rng.randint(290, 400), rng.randint(290, 400)) for _ in range(60)]
    return [*chain, *hub, *random_edges, (500, 500)]


def search(edges, sources) -> dict[int, tuple[int, int]]:
    neighbours = collections.defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    visited = {source: (0, source) for source in sorted(sources)}
    queue = list(visited)
    for node in queue:
        hops, origin = visited[node]
        for neighbour in neighbours[node] - visited.keys():
            visited[neighbour] = (hops + 1, origin)
            queue.append(neighbour)
    return visited


def test_connected_components_match_reachable_node_sets(spark, edges):
    nodes_by_component = collections.defaultdict(set)
    components_df = connected_components(
        make_df(spark, "source bigint, target bigint", edges)
    )
    for node, component in components_df.collect():
        nodes_by_component[component].add(node)
    expected = {frozenset(search(edges, [node])) for node, _ in edges}
    assert set(map(frozenset, nodes_by_component.values())) == expected


def test_finds_nearest_source_and_breaks_ties_by_lowest_id(spark, edges):
    sources = [0, 4, 150, 120, 999]
    nearest_df = find_nearest_sources(
        symmetrize_edges(make_df(spark, "source bigint, target bigint", edges)),
        make_df(spark, "node bigint, origin bigint", zip(sources, sources)),
    )
    expected = [(node, *nearest) for node, nearest in search(edges, sources).items()]
    assert sorted(nearest_df.collect()) == sorted(expected)


def test_send_shuffles_values_but_not_edges(spark, edges, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    with Adjacency(
        stage(make_df(spark, "source bigint, target bigint", edges))
    ) as graph:
        messages_df = graph.send(spark.range(600).toDF("node"))
        plan = get_executed_plan(messages_df)
        assert sorted(node for (node,) in messages_df.collect()) == sorted(
            dst for _, dst in edges
        )
    plan_above_scan, cache_scan, _ = plan.partition("InMemoryTableScan")
    assert (
        cache_scan and "_shard" in plan_above_scan and "Exchange" not in plan_above_scan
    )


def test_community_detection_does_not_broadcast_nodes_or_communities_over_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(communities, "MAX_BROADCAST_COMMUNITIES", 1, raising=False)
    rows = [
        (merchant_id + n, merchant_id, 5)
        for merchant_id in (10, 20, 30)
        for n in range(3)
    ]
    purchases_df = make_df(
        spark, "client_id bigint, merchant_id bigint, amount int", rows
    )
    with plans_written(spark) as plans:
        nodes = communities.detect_merchant_communities(purchases_df).collect()
    assert {(row.node_id // 10, row.community_id) for row in nodes} == {
        (1, 10),
        (2, 20),
        (3, 30),
    }
    assert plans and not any("BroadcastExchange" in plan for plan in plans)
