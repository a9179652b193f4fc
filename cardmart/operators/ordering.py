"""Skew-tolerant row numbering, running aggregates and lag for groups of any size.

A plain window processes each group in one task, and an unpartitioned window processes the whole
table in one. These operators first split oversized groups into consecutive slices at sampled
boundaries. The window runs within each slice, and a small table with one row per slice supplies
the aggregates of the preceding slices. Results are exact for any choice of boundaries.

``order_by`` is always ascending with nulls first; negate a numeric column to sort descending. It
should be unique within a group, since tied rows cannot be split and have no deterministic order.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cardmart.operators.evaluation import with_columns_once
from cardmart.operators.joins import broadcast_if_small
from cardmart.operators.reshape import union_all
from cardmart.sources.scratch import stage

MIN_SLICE_ROWS = 25_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32

SortOrder = Sequence[Column | str]


class _Accumulator(NamedTuple):
    """Defines how a value is aggregated within a slice and combined across slices."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def add_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    previous: Sequence[str] = (),
    stored: DataFrame | None = None,
) -> DataFrame:
    """Add running sums, running maxima and lagged values within each group.

    Args:
        sums: Output column names mapped to non-null values to sum, including the current row.
        maxima: Output column names mapped to values for a running maximum; nulls are ignored.
        previous: Columns of the preceding row to add as the struct ``previous``, which is null on
            a group's first row.
        stored: A materialized table that matches ``df`` in all the referenced columns. If given,
            slice boundaries and per-slice aggregates are computed from it, and ``df`` is read once
            and never staged.
    """
    accumulators = {
        **{
            name: _Accumulator(value, F.sum, _add)
            for name, value in (sums or {}).items()
        },
        **{
            name: _Accumulator(value, F.max, F.greatest)
            for name, value in (maxima or {}).items()
        },
    }
    groups = _SlicedGroups(df, keys, order_by, stored)
    running_window = groups.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_columns = {
        name: acc.aggregate(acc.value).over(running_window)
        for name, acc in accumulators.items()
    }
    if previous:
        new_columns["previous"] = F.lag(F.struct(*previous)).over(groups.window)
    result_df = groups.rows.withColumns(new_columns)

    if groups.is_cut:
        slice_accumulators = dict(accumulators)
        if previous:
            sortable_row = F.struct(*groups.order, F.struct(*previous).alias("row"))
            slice_accumulators["previous"] = _Accumulator(
                sortable_row, F.max, _coalesce_previous_row
            )
        result_df = result_df.join(
            groups.earlier_slices(slice_accumulators), ["_group", "_slice"], "left"
        )
        prefix = F.col("_before")
        result_df = result_df.withColumns(
            {
                name: acc.combine(F.col(name), prefix[name])
                for name, acc in slice_accumulators.items()
            }
        )
    return result_df.select(*df.columns, *new_columns)


def _add(own: Column, before: Column) -> Column:
    return own + F.coalesce(before, F.lit(0))


def _coalesce_previous_row(own: Column, before: Column) -> Column:
    return F.coalesce(own, before["row"])


def add_row_numbers(
    df: DataFrame,
    name: str,
    order_by: SortOrder,
    keys: Sequence[str] = (),
    after: int | Column = 0,
) -> DataFrame:
    """Prepend a column of consecutive row numbers within each group, starting at ``after`` + 1."""
    numbered_df = add_running_columns(df, keys, order_by, sums={name: F.lit(1)})
    return numbered_df.select((F.col(name) + after).alias(name), *df.columns)


def add_row_numbers_by_run(
    df: DataFrame, name: str, run_col: str, index_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows by ``run_col``, then ``index_col``, without shuffling them.

    A run is a range of consecutive indexes, such as the rows of one file. It reserves one number
    per index from its minimum to its maximum. ``df`` is read twice, so it must be materialized.
    """
    min_index = F.col("_lowest")
    max_index = F.col("_highest")
    runs = df.groupBy(*keys, run_col).agg(
        F.min(index_col).alias("_lowest"), F.max(index_col).alias("_highest")
    )
    runs = add_running_columns(
        runs, keys, [run_col], sums={"_last_number": max_index - min_index + 1}
    )
    offsets = runs.select(
        *keys, run_col, (F.col("_last_number") - max_index).alias("_shift")
    )
    joined_df = df.join(broadcast_if_small(offsets), [*keys, run_col])
    return joined_df.select(
        (F.col(index_col) + F.col("_shift")).alias(name), *df.columns
    )


def add_row_numbers_by_file_position(name: str, *scans: DataFrame) -> DataFrame:
    """Union Parquet scans and number the rows 1..N by file path and row index."""
    position_cols = ("_metadata.file_path", "_metadata.row_index")
    combined_df = union_all(scan.select("*", *position_cols) for scan in scans)
    return add_row_numbers_by_run(combined_df, name, "file_path", "row_index").drop(
        "file_path", "row_index"
    )


def nulls_last(*columns: str) -> list[Column]:
    """Return sort expressions that order each column ascending with nulls last."""
    pairs = (
        (F.isnull(column).alias(f"{column}_is_null"), F.col(column))
        for column in columns
    )
    return [expr for pair in pairs for expr in pair]


def get_rows_per_slice(spark: SparkSession, row_count: int) -> int:
    """Return the number of rows above which a key is considered skewed and should be split."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(MIN_SLICE_ROWS, row_count // (num_partitions * SLICES_PER_PARTITION))


class _SlicedGroups:
    """A table whose rows are tagged with their ``_group`` and, if any group is split, ``_slice``.

    There are at most about ``SLICES_PER_PARTITION`` boundaries per shuffle partition, regardless of
    table size. This keeps the boundaries and the per-slice aggregates small enough to broadcast.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: SortOrder,
        stored: DataFrame | None,
    ):
        sort_exprs = {f"_order{i}": expr for i, expr in enumerate(order_by)}
        self.order = [
            expr if isinstance(expr, str) else name for name, expr in sort_exprs.items()
        ]
        helper_cols = {
            name: expr for name, expr in sort_exprs.items() if not isinstance(expr, str)
        }
        if not keys:
            keys, helper_cols["_all"] = ["_all"], F.lit(0)
        self._keys = keys

        if stored is None:
            df = stored = stage(df.withColumns(helper_cols))
        else:
            df, stored = df.withColumns(helper_cols), stored.withColumns(helper_cols)
        self.rows, stored = (
            rows.withColumn("_group", F.struct(*keys)) for rows in (df, stored)
        )
        boundaries = self._find_cuts(stored)
        max_boundaries = (
            0
            if boundaries is None
            else boundaries.agg(F.max(F.size("_cuts"))).first()[0] or 0
        )
        self.is_cut = max_boundaries > 0
        if self.is_cut:
            self.rows, self._rows_of_cut_groups = (
                self._place_among_cuts(
                    rows.join(F.broadcast(boundaries), "_group", how), max_boundaries
                )
                for rows, how in ((self.rows, "left"), (stored, "inner"))
            )

    @property
    def window(self) -> WindowSpec:
        partition_cols = [*self._keys, "_slice"] if self.is_cut else self._keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def earlier_slices(self, accumulators: Mapping[str, _Accumulator]) -> DataFrame:
        """For each slice of a split group, aggregate the preceding slices into ``_before``."""
        slice_aggs = self._rows_of_cut_groups.groupBy("_group", "_slice").agg(
            *(
                acc.aggregate(acc.value).alias(name)
                for name, acc in accumulators.items()
            )
        )
        prefix_window = Window.partitionBy("_group").orderBy("_slice")
        prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = (
            acc.aggregate(F.col(name)).over(prefix_window).alias(name)
            for name, acc in accumulators.items()
        )
        return F.broadcast(
            slice_aggs.select(
                "_group", "_slice", F.struct(*prefix_aggs).alias("_before")
            )
        )

    def _find_cuts(self, rows: DataFrame) -> DataFrame | None:
        """Return each oversized group's sorted boundaries, or None if the table fits in one slice."""
        row_count = rows.count()
        rows_per_slice = get_rows_per_slice(rows.sparkSession, row_count)
        if row_count <= rows_per_slice:
            return None
        stride = min(SAMPLES_PER_SLICE, rows_per_slice)
        sample_rank = F.row_number().over(Window.partitionBy("_group").orderBy("point"))
        return stage(
            rows.select("_group", F.struct(*self.order).alias("point"))
            .sample(fraction=stride / rows_per_slice, seed=0)
            .withColumn("place", sample_rank)
            .filter(F.col("place") % stride == 0)
            .groupBy("_group")
            .agg(F.sort_array(F.collect_set("point")).alias("_cuts"))
        )

    def _place_among_cuts(self, rows: DataFrame, max_boundaries: int) -> DataFrame:
        """Set ``_slice`` to the number of boundaries at or before each row, using binary search."""
        sort_key = F.struct(*self.order)
        search_df = rows
        slice_index = F.when(F.col("_cuts").isNotNull(), 0)
        for bit in reversed(range(max_boundaries.bit_length())):
            probe_index = slice_index + 2**bit
            next_index = F.when(
                F.try_element_at("_cuts", probe_index) <= sort_key, probe_index
            ).otherwise(slice_index)
            search_df = with_columns_once(search_df, {f"_passed{bit}": next_index})
            slice_index = F.col(f"_passed{bit}")
        return search_df.select(*rows.columns, slice_index.alias("_slice")).drop(
            "_cuts"
        )
