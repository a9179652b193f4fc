"""Helpers for reading, deduplicating and writing streams."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardmart.schemas import SCHEMAS
from cardmart.sources import scratch
from cardmart.sources.warehouse import Table

# Defaults applied at query start. Values already set on the session take precedence.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, no matter how far apart its duplicates arrive.

    Built-in streaming deduplication has no partial aggregation, so all duplicates of a row would be
    shuffled to one task. A grouped aggregation combines them map-side instead. A row is new if its
    minimum and maximum batch timestamps are equal.
    """
    # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
    timestamped = stream.withColumn("_batch", F.current_timestamp())
    flagged = timestamped.groupBy(*stream.columns).agg(
        (F.min("_batch") == F.max("_batch")).alias("_is_new")
    )
    return flagged.filter("_is_new").drop("_is_new")


def upsert_into(
    table: Table,
    stream: DataFrame,
    keys: Sequence[str],
    every: str | None,
    keep: Column | None = None,
) -> StreamingQuery:
    """Upsert each batch's changed aggregates into ``table``, deleting those that fail ``keep``.

    Rows contain full totals rather than deltas, so replaying a batch is idempotent.
    """
    table.create_if_missing(stream.schema)
    writer = stream.writeStream.outputMode("update")
    writer = writer.foreachBatch(lambda batch_df, _: table.patch(batch_df, keys, keep))
    return _start(writer, stream.sparkSession, table, every)


def apply_batches(
    table: Table,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Stage each batch's new or changed rows and pass them to ``process_batch`` with the batch id.

    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """
    spark = stream.sparkSession

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scoped(spark):
            process_batch(scratch.stage(batch_df, spark), batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(stage_and_process)
    return _start(writer, spark, table, every)


def _start(
    writer: DataStreamWriter, spark: SparkSession, table: Table, every: str | None
) -> StreamingQuery:
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", str(table.folder / "progress")
    )
    # A query copies the session config when it starts, so the defaults can be unset afterwards.
    unset_keys = [
        key for key in ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, ROCKSDB_STATE_CONF[key])
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
