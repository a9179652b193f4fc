import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardmart.llm import mixing
from cardmart.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    run_flight_phase,
    run_landing_phase,
    plan_mix,
)
from tests.llm.corpora import collect_by_id, with_clashing_columns

SCHEMA = "doc_id long, text string, source string"
WEIGHT_SCHEMA = "source string, weight int"


def group_by_source(plan_df):
    groups = defaultdict(list)
    for row in plan_df.collect():
        groups[row.source].append(row)
    return groups


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.uniform(0.05, 0.95, 60)
    sizes = rng.integers(1, 500, 60).astype(float)
    samples = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(1500)]
    )
    assert samples.sum(axis=1) == pytest.approx(probabilities.sum())
    assert samples @ sizes == pytest.approx(probabilities @ sizes)
    assert ((samples > 0) & (samples < 1)).sum(
        axis=1
    ).max() <= mixing.LANDING_PHASE_DOCUMENTS
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.05)


def test_landing_phase_selects_best_balanced_sample():
    selection = run_landing_phase(
        np.array([1, 0.5, 0.5, 0.5, 0]),
        np.array([9, 10, 3, 6, 9]),
        0,
        np.random.default_rng(0),
    )
    assert selection.tolist() in ([1, 1, 0, 0, 0], [1, 0, 1, 1, 0])


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    sizes = {"A": 10, "a": 80, "b": 410, "é": 0, None: 500}
    rows = [
        (i, "w " * size or None, source)
        for i, (source, size) in enumerate(sizes.items())
    ]
    corpus_df = with_clashing_columns(
        spark.createDataFrame([*rows, rows[0], (None, "w", "b")], SCHEMA)
    )
    weights_df = assign_cyclic_weights(corpus_df, (5, 2, 1))
    assert dict(weights_df.collect()) == {"A": 5, "a": 2, "b": 1, "é": 5, None: 2}
    targets = {
        row.source: row.target
        for row in collect_by_id(plan_mix(corpus_df, weights_df)).values()
    }
    assert targets == pytest.approx(
        {"A": 30, "a": 240, "b": 730 / 3, "é": 0, None: 1460 / 3}
    )


def test_plan_balances_words_and_documents_across_groups_and_is_deterministic(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "GROUP_DOCUMENTS", 100)
    rng = random.Random(0)
    rows = [
        (i, "w " * int(rng.lognormvariate(3, 1.2)), rng.choice("aaaabc"))
        for i in range(3000)
    ]
    corpus_df = spark.createDataFrame(rows, SCHEMA)
    weights_df = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], WEIGHT_SCHEMA)
    plan_df = plan_mix(corpus_df, weights_df)

    for source_rows in group_by_source(plan_df).values():
        rate, non_empty_rows = source_rows[0].target / source_rows[0].source_size, [
            r for r in source_rows if r.size
        ]
        assert sum(r.copies * r.size for r in source_rows) == pytest.approx(
            source_rows[0].target, rel=2e-3
        )
        assert sum(r.copies for r in source_rows) == pytest.approx(
            rate * len(non_empty_rows), abs=4
        )
        assert {r.copies for r in non_empty_rows} == {int(rate), int(rate) + 1}
    assert collect_by_id(plan_df) == collect_by_id(
        plan_mix(corpus_df.orderBy(F.desc("doc_id")).repartition(5), weights_df)
    )


def test_mix_upsamples_documents_and_drops_unweighted_sources(spark):
    corpus_df = spark.createDataFrame([(1, "a b", "kept"), (2, "c d", "other")], SCHEMA)
    plan_df = plan_mix(corpus_df, spark.createDataFrame([("kept", 1)], WEIGHT_SCHEMA))
    assert sorted(apply_mix(corpus_df, plan_df).collect()) == [
        (1, "a b", "kept", 1),
        (1, "a b", "kept", 2),
    ]
