"""Join strategies for skewed keys and for inputs of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.sources.scratch import stage

MAX_BROADCAST_ROWS = 1_000_000
NUM_KEY_RANGES = 16
TILE_ROWS = 2000


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join detail ``rows`` to a derived ``lookup_df`` that has one or a few rows per key.

    The lookup table is staged first, for two reasons. First, Spark gets accurate size statistics
    and broadcasts it only if it is small. Second, for larger tables, adaptive query execution (AQE)
    splits skewed partitions only when both sides come directly from a shuffle. A table that was
    just aggregated by the join key would not be reshuffled, leaving a hot key on a single task.
    """
    return rows.join(stage(lookup_df), on if isinstance(on, str) else list(on), how)


def key_range_filter(rows: DataFrame, key: str, margin: int = 0) -> Column:
    """Build a predicate that covers every value of the integer ``key`` in materialized ``rows``.

    The predicate consists of a few ranges, so Parquet can skip the files and pages between them.
    Data skipping is most effective on tables clustered by the key. Each range is widened by
    ``margin`` on both sides.
    """
    quantiles = [(i + 1) / NUM_KEY_RANGES for i in range(NUM_KEY_RANGES)]
    boundaries = rows.agg(F.percentile_approx(key, quantiles, 100)).first()[0]
    if boundaries is None:
        return F.lit(False)
    bucket = F.expr(" + ".join(f"int({key} > {boundary})" for boundary in boundaries))
    ranges = (
        rows.dropna(subset=[key]).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    padded_ranges = ((low - margin, high + margin) for _, low, high in ranges)
    return F.expr(
        " OR ".join(
            f"({key} >= {low} AND {key} <= {high})" for low, high in padded_ranges
        )
    )


def pruned_semi_join(
    large_df: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``large_df`` to the small, materialized ``rows`` and stage the result.

    The first key must be an integer, and the scan is pruned to its ranges in ``rows``. The keys are
    deduplicated before the join and no operator follows it, so Spark can split skewed partitions.
    """
    keys_df = stage(rows.select(*keys).distinct())
    pruned_df = large_df.filter(key_range_filter(keys_df, keys[0]))
    return stage(
        pruned_df.join(keys_df, list(keys), "left_semi").select(*large_df.columns)
    )


def pruned_anti_join(
    rows: DataFrame, large_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the materialized ``rows`` whose keys are missing from the much larger ``large_df``.

    A plain anti-join would shuffle the large side. This only probes it for the keys in ``rows``.
    """
    existing_keys = pruned_semi_join(large_df.select(*keys), rows, keys)
    return lookup_join(rows, existing_keys.distinct(), keys, "left_anti").select(
        *rows.columns
    )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join two DataFrames, salting keys that are skewed on both sides into a grid of tiles.

    AQE detects skew from a task's input size, so it misses keys whose join output explodes. Each
    tile joins about ``TILE_ROWS`` rows from each side. Both inputs are read twice.
    """
    keys = list(keys)
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left"))
    tagged_keys = tagged_keys.union(right.select(*keys, F.lit(False)))
    grid_sizes = tagged_keys.groupBy(keys).agg(
        F.ceil(F.count_if("is_left") / TILE_ROWS).alias("_rows"),
        F.ceil(F.count_if(~F.col("is_left")) / TILE_ROWS).alias("_columns"),
    )
    grid_sizes = stage(grid_sizes.filter("_rows * _columns > 1"))
    if grid_sizes.isEmpty():
        return left.join(right, keys)

    def assign_tiles(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        num_salts, num_replicas = (
            F.coalesce(f"{axis}s", F.lit(1)) for axis in (salt_axis, replica_axis)
        )
        return df.join(broadcast_if_small(grid_sizes), keys, "left").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), num_salts).alias(salt_axis),
            F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(replica_axis),
        )

    tile_keys = [*keys, "_row", "_column"]
    # An explicit partition count prevents AQE from coalescing the small tiles.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiled_dfs = (
        assign_tiles(left, "_row", "_column"),
        assign_tiles(right, "_column", "_row"),
    )
    left, right = (df.repartition(num_partitions, *tile_keys) for df in tiled_dfs)
    return left.join(right, tile_keys).drop("_row", "_column")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if its row count is within the limit."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def shuffle_if_large(df: DataFrame, max_rows: int) -> DataFrame:
    """Prevent a narrow, materialized table with more than ``max_rows`` rows from being broadcast.

    Spark decides by compressed size, which can be a small fraction of the in-memory hash table.
    """
    return df.hint("merge") if df.count() > max_rows else df
