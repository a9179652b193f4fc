"""Exact near-duplicate detection for embeddings, using a pigeonhole join over subspaces.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. If their
coordinates are split into blocks, at least one block is within its share of that bound. Each block
therefore gets a low-dimensional range join, and the candidates from all blocks are verified on the
full vectors. The vectors are rotated first to spread the variance evenly across the blocks.

Each range join builds a grid over the block's leading coordinates, with the radius as cell width.
A box spans two cells per axis and handles the pairs whose per-axis minimum cell is its corner.
Within a box, a sweep along the next coordinate prunes further. Large boxes are sharded so that no
task processes more than two shards. Tasks return neighbour counts and a spanning forest instead of
the pairs themselves.

Grid pruning depends on the radius: it is very effective for thresholds near 1 or clustered vectors,
but saves only a constant factor for uniformly distributed vectors at a threshold like 0.9.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.llm.components import components, local_connected_components
from cardmart.llm.corpus import deduplicate_by_key, materialize
from cardmart.operators.joins import broadcast_if_small

# Rotated unit vectors are quantized to this many steps per unit. Their squared distances are then
# integers below 2**24, which are exact in float32, so all tasks agree on the blocks in which a pair
# is within the radius.
QUANTIZATION_STEPS = 1024
TILE_ROWS, TILE_COLUMNS = 256, 4096


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    block_dims: int = 8,
    grid_dims: int = 2,
    shard_values: int = 2**21,
) -> DataFrame:
    """Group rows (``vec_id``, ``embedding``) linked by cosine similarity >= ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of other rows it matches), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether it has that id). Vectors that are
    null, empty or zero, or contain a null or non-finite value, match nothing. Vectors of different
    lengths never match. Rows with a null id are dropped, and duplicate ids keep the maximum vector.

    The remaining arguments only affect performance: ``block_dims`` is the number of dimensions per
    block (a power of two), ``grid_dims`` is how many of them the grid indexes, and ``shard_values``
    is the target number of vector elements per shard.
    """
    if block_dims.bit_count() != 1 or not 0 < grid_dims < block_dims:
        raise ValueError(
            "block_dims must be a power of two, and grid_dims between 0 and block_dims."
        )
    projection = _BlockProjection(threshold, block_dims, grid_dims)
    vectors = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    vectors = deduplicate_by_key(vectors, "vec_id", "embedding")
    points = materialize(
        vectors.where(_is_finite_nonzero(F.col("embedding")))
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("point"), F.count("*").alias("copies"))
    )

    def join_shards(key: tuple, shards: pa.Table) -> pa.Table:
        _, block, _, low_shard, high_shard = (part.as_py() for part in key)
        return _BoxRangeJoin(shards, projection, block).links(low_shard, high_shard)

    edges = materialize(
        _assign_shard_pairs(_assign_grid_boxes(points, projection), shard_values)
        .groupBy("dims", "block", "corner", "low", "high")
        .applyInArrow(join_shards, "source long, neighbours long, target long")
    )
    labels = components(
        materialize(
            edges.where("source != target").select("source", "target").distinct()
        )
    )
    neighbour_counts = edges.groupBy(F.col("source").alias("point")).agg(
        F.sum("neighbours").alias("neighbours")
    )
    point_stats = points.join(neighbour_counts, "point", "left")
    point_stats = point_stats.join(labels.toDF("point", "label"), "point", "left")

    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce(
        "neighbours", F.lit(0)
    )
    component_id = F.coalesce("label", "point", "vec_id")
    return vectors.join(point_stats, "embedding", "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _assign_grid_boxes(points: DataFrame, projection: _BlockProjection) -> DataFrame:
    """Replicate each point to every grid box that contains it.

    Bit i of ``shift`` is set when the point is in the box's upper cell on axis i.
    """

    @F.pandas_udf("array<int>")
    def compute_cells(vectors: pd.Series) -> pd.Series:
        by_length = (group for _, group in vectors.groupby(vectors.map(len)))
        cells = (
            pd.Series(list(projection.cells(np.stack(grp))), grp.index)
            for grp in by_length
        )
        return pd.concat(cells).sort_index()

    axes = projection.grid_dims
    corner = (
        F.col("cells")[F.col("block") * axes + i] - F.getbit("shift", F.lit(i))
        for i in range(axes)
    )
    return (
        materialize(
            points.withColumns(
                {"cells": compute_cells("embedding"), "dims": F.size("embedding")}
            )
        )
        .withColumn(
            "block",
            F.explode(F.sequence(F.lit(0), (F.size("cells") / axes).cast("int") - 1)),
        )
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(2**axes - 1))))
        .withColumn("corner", F.xxhash64(*corner))
        .drop("cells")
    )


def _assign_shard_pairs(boxes: DataFrame, shard_values: int) -> DataFrame:
    """Shard each box and replicate points to every (``low``, ``high``) pair with their shard."""
    box_key = ["dims", "block", "corner"]
    sizes = boxes.groupBy(box_key).agg(
        F.ceil(F.sum("dims") / shard_values).alias("shards")
    )
    n_shards = F.coalesce("shards", F.lit(1))
    return (
        boxes.join(
            broadcast_if_small(materialize(sizes.where("shards > 1"))), box_key, "left"
        )
        .withColumn("shard", F.pmod(F.xxhash64("point"), n_shards))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_shards - 1)))
        .withColumns(
            {"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}
        )
        .drop("shards", "other")
    )


@dataclass(frozen=True)
class _BlockProjection:
    """Rotates and quantizes vectors, and splits them into blocks of ``dims`` coordinates."""

    threshold: float
    dims: int
    grid_dims: int

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rotate and quantize unit vectors into an array indexed by (block, row, coordinate).

        The rotation is a Walsh-Hadamard transform of the zero-padded vector with fixed sign flips.
        """
        n_rows, length = unit_vectors.shape
        width = max(1 << (length - 1).bit_length(), self.dims)
        rotated = np.zeros((width, n_rows))
        rotated[:length] = (
            unit_vectors * np.random.RandomState(0).choice((-1, 1), length)
        ).T
        for level in range(width.bit_length() - 1):
            halves = rotated.reshape(-1, 2, n_rows << level)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
        quantized = np.rint(rotated * (QUANTIZATION_STEPS / math.sqrt(width))).astype(
            np.float32
        )
        return np.ascontiguousarray(
            quantized.reshape(-1, self.dims, n_rows).transpose(0, 2, 1)
        )

    def radius(self, block_count: int) -> float:
        """Return the per-block radius in quantization steps, plus the worst-case rounding error."""
        return (
            QUANTIZATION_STEPS * math.sqrt((2 - 2 * self.threshold) / block_count)
            + math.sqrt(self.dims)
            + 0.01
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell index on every axis of every block's grid."""
        codes = self.codes(_units(vectors))
        cells = codes[:, :, : self.grid_dims].astype(np.int32) // math.ceil(
            self.radius(len(codes))
        )
        return cells.transpose(1, 0, 2).reshape(len(vectors), -1)


class _BoxRangeJoin:
    """Range join for one block, over one or two shards of a grid box."""

    def __init__(self, shards: pa.Table, projection: _BlockProjection, block: int):
        self._point, self._copies, self._shift, self._shard = (
            shards[name].to_numpy() for name in ("point", "copies", "shift", "shard")
        )
        values = shards["embedding"].combine_chunks().flatten().to_numpy()
        self._units = _units(values.reshape(len(shards), -1))
        self._codes = projection.codes(self._units)
        self._radius = projection.radius(len(self._codes))
        self._blocks, self._block = projection, block

    def links(self, low_shard: int, high_shard: int) -> pa.Table:
        """Return each matched point with its count of matching rows and its spanning tree root."""
        neighbours = np.zeros(len(self._point), np.int64)
        root = np.arange(len(self._point))
        for left_idx, right_idx in self._sides(low_shard, high_shard):
            for a, b in itertools.starmap(
                self._verified, self._near_pairs(left_idx, right_idx)
            ):
                if len(a):
                    np.add.at(neighbours, a, self._copies[b])
                    np.add.at(neighbours, b, self._copies[a])
                    disjoint = root[a] != root[b]
                    roots, merged = local_connected_components(
                        root[a[disjoint]], root[b[disjoint]]
                    )
                    root[roots] = merged
                    root = root[root]
        edges = {
            "source": self._point,
            "neighbours": neighbours,
            "target": self._point[root],
        }
        return pa.table(edges).filter(neighbours > 0)

    def _sides(
        self, low_shard: int, high_shard: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices for the cell pairs this box handles: not both upper on any axis."""
        order = np.argsort(self._codes[self._block, :, self._blocks.grid_dims])
        shifts = range(2**self._blocks.grid_dims)
        cell_rows = {
            (shard, shift): order[
                (self._shard[order] == shard) & (self._shift[order] == shift)
            ]
            for shard in {low_shard, high_shard}
            for shift in shifts
        }
        for left_shift, right_shift in itertools.product(shifts, shifts):
            if not left_shift & right_shift and (
                low_shard < high_shard or left_shift <= right_shift
            ):
                yield cell_rows[low_shard, left_shift], cell_rows[
                    high_shard, right_shift
                ]

    def _near_pairs(
        self, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> Iterator[tuple]:
        """Sweep two sorted cells in tiles, yielding the pairs within the radius in this block."""
        left, right = (self._codes[self._block, rows] for rows in (left_idx, right_idx))
        left_sweep, right_sweep = (
            side[:, self._blocks.grid_dims] for side in (left, right)
        )
        # The dot product of (-2x, x.x, 1) and (y, 1, y.y) is the squared distance between x and y.
        left = np.column_stack(
            [-2 * left, (left**2).sum(axis=1), np.ones_like(left_sweep)]
        )
        right = np.column_stack(
            [right, np.ones_like(right_sweep), (right**2).sum(axis=1)]
        )
        for top in range(0, len(left_idx), TILE_ROWS):
            tile = slice(top, top + TILE_ROWS)
            bounds = (
                left_sweep[top] - self._radius,
                left_sweep[tile][-1] + self._radius + 1,
            )
            first, stop = np.searchsorted(right_sweep, bounds)
            for start in range(
                top if left_idx is right_idx else first, stop, TILE_COLUMNS
            ):
                sq_distances = (
                    left[tile] @ right[start : min(start + TILE_COLUMNS, stop)].T
                )
                in_radius = np.flatnonzero(sq_distances <= int(self._radius**2))
                rows, columns = np.divmod(in_radius, sq_distances.shape[1])
                is_unique = (top + rows < start + columns) | (left_idx is not right_idx)
                yield left_idx[top + rows[is_unique]], right_idx[
                    start + columns[is_unique]
                ]

    def _verified(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidates that meet the threshold, excluding those an earlier block reports."""
        is_match = self._cosines(a, b) >= self._blocks.threshold
        a, b = a[is_match], b[is_match]
        for codes in self._codes[: self._block]:
            outside_radius = ((codes[a] - codes[b]) ** 2).sum(axis=1) > int(
                self._radius**2
            )
            a, b = a[outside_radius], b[outside_radius]
        return a, b

    def _cosines(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if len(a) <= 4 * TILE_COLUMNS:
            return np.einsum("ij,ij->i", self._units[a], self._units[b])
        (rows, row_idx), (cols, col_idx) = (
            np.unique(side, return_inverse=True) for side in (a, b)
        )
        return (self._units[rows] @ self._units[cols].T)[row_idx, col_idx]


def _units(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in float64, rescaling first to avoid overflow and underflow."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponent)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))
