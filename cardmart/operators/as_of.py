"""Point-in-time (as-of) joins against versioned records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.operators.ordering import add_running_columns
from cardmart.operators.reshape import union_all
from cardmart.sources.scratch import stage

# Keys with up to this many versions use a range join; keys with more use a forward fill.
MAX_DIRECT_VERSIONS = 64


def join_as_of(
    rows: DataFrame, versions: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Left join each row to the version of its key that was valid at ``timestamp_col``.

    Each key's versions must be contiguous. A version covers the half-open interval from
    ``valid_from`` (inclusive) to ``valid_to`` (exclusive), and a null bound means unbounded.
    """
    value_cols = [
        name for name in versions.columns if name not in (key, "valid_from", "valid_to")
    ]
    version_struct = F.struct("valid_from", "valid_to", *value_cols).alias("_held")
    versions = stage(versions.select(F.col(key).alias("_key"), version_struct))
    hot_keys = stage(
        versions.groupBy("_key").count().filter(F.col("count") > MAX_DIRECT_VERSIONS)
    )

    keyed_rows = rows.withColumn("_key", F.when(F.isnotnull(timestamp_col), F.col(key)))
    if hot_keys.isEmpty():
        joined = _join_by_range(keyed_rows, versions, timestamp_col)
    else:
        # Replace each hot key's versions with a single marker row whose interval is unbounded.
        hot_key_markers = hot_keys.select("_key", F.lit(True).alias("_is_busy"))
        reduced_versions = stage(
            union_all([versions.join(hot_keys, "_key", "left_anti"), hot_key_markers])
        )
        range_joined = stage(
            _join_by_range(keyed_rows, reduced_versions, timestamp_col)
        )
        forward_filled = _join_by_forward_fill(
            range_joined.filter("_is_busy").select(*keyed_rows.columns),
            versions.join(hot_keys, "_key", "left_semi"),
            timestamp_col,
        )
        joined = union_all([range_joined.filter(F.isnull("_is_busy")), forward_filled])
    return joined.select(*rows.columns, *(f"_held.{name}" for name in value_cols))


def _join_by_range(
    rows: DataFrame, versions: DataFrame, timestamp_col: str
) -> DataFrame:
    start = F.col("_held.valid_from")
    end = F.col("_held.valid_to")
    in_range = (start.isNull() | (start <= F.col(timestamp_col))) & (
        end.isNull() | (F.col(timestamp_col) < end)
    )
    keys_match = F.col("_key") == F.col("_version_key")
    return rows.join(
        versions.withColumnRenamed("_key", "_version_key"),
        keys_match & in_range,
        "left",
    )


def _join_by_forward_fill(
    rows: DataFrame, versions: DataFrame, timestamp_col: str
) -> DataFrame:
    """Union rows with versions, order them by time and forward-fill the latest version per key."""
    event_time = F.coalesce(timestamp_col, "_held.valid_from")
    order_by = [event_time, F.isnull("_held"), F.xxhash64(*rows.columns)]
    forward_filled = add_running_columns(
        union_all([rows, versions]),
        ["_key"],
        order_by,
        maxima={"_last": F.col("_held")},
    )
    return forward_filled.filter(F.isnull("_held")).select(
        *rows.columns, F.col("_last").alias("_held")
    )
