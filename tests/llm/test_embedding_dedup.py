import math

import numpy as np
import pytest

from cardmart.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpora import reference_components, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(count: int, dims: int) -> np.ndarray:
    """Generate vectors scattered around a few centroids, plus a dense cluster and duplicates."""
    rng = np.random.default_rng(dims)
    centroids = rng.normal(size=(12, dims))[rng.integers(12, size=count)]
    scattered = centroids + rng.normal(size=(count, dims)) * rng.uniform(
        0, 0.7, (count, 1)
    )
    dense_cluster = centroids[0] + rng.normal(size=(300, dims)) * 0.001
    return np.concatenate([scattered, dense_cluster, scattered[:20], scattered[:5] * 3])


@pytest.mark.parametrize(
    "dims, threshold, options",
    [
        (64, 0.9, {}),
        (64, 0.9, {"shard_values": 64 * 150}),
        (20, 0.97, {"block_dims": 4, "grid_dims": 3}),
        (3, 0.5, {"grid_dims": 1}),
    ],
)
def test_near_duplicates_match_brute_force(spark, dims, threshold, options):
    vectors = make_clustered_vectors(400, dims)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    labels = reference_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )

    vectors_df = with_clashing_columns(
        spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    )
    result_df = find_near_duplicate_vectors(vectors_df, threshold, **options)

    assert sorted(result_df.collect()) == [
        (i, adjacency[i].sum(), labels[i], labels[i] == i) for i in labels
    ]


def test_zero_and_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e-300, 0.0]),
        (21, [1e300, 1e299]),
        (21, [1e300, 1e299]),
        (22, [1.0, 0.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])], SCHEMA
    )
    assert sorted(find_near_duplicate_vectors(vectors_df).collect()) == [
        *((i, 0, i, True) for i in range(12)),
        *[(20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )
