import itertools
from unittest.mock import Mock

from cardmart.llm import components
from cardmart.llm.corpus import materialize
from tests.llm.corpora import reference_components

LINK_SCHEMA = "source long, target long"


def test_small_graph_is_reduced_before_distributed_contraction(spark, monkeypatch):
    components_spy = Mock(wraps=components.connected_components)
    monkeypatch.setattr(components, "connected_components", components_spy)
    edges = [
        *itertools.combinations(range(40), 2),
        *((i + 1, i) for i in range(50, 70)),
        (99, 99),
    ]
    labels_df = components.components(
        materialize(spark.createDataFrame(edges, LINK_SCHEMA).repartition(3))
    )
    expected = reference_components(set(itertools.chain(*edges)), edges)
    assert sorted(labels_df.collect()) == sorted(expected.items())
    components_spy.assert_called_once()
    assert components_spy.call_args.args[0].count() <= 3 * len(expected)


def test_empty_graph_returns_no_labels(spark):
    assert components.components(
        materialize(spark.createDataFrame([], LINK_SCHEMA))
    ).isEmpty()
