"""Streaming ingestion of delivered payment files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardmart.cleaning.transactions import get_quarantined_records, validate_delivery
from cardmart.incremental.writes import append_rows
from cardmart.schemas import TRANSACTION_COLUMNS
from cardmart.sources.warehouse import Table
from cardmart.streaming.runtime import apply_batches, deduplicate_stream


def ingest_files(
    lines: DataFrame, table: Table, quarantine: Table, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated, cleaned rows to ``table`` and rejected records to ``quarantine``."""
    validated = validate_delivery(lines)
    is_accepted = F.col("outcome") == "accepted"
    records = validated.select(
        F.when(is_accepted, F.struct(*TRANSACTION_COLUMNS)).alias("accepted"),
        F.when(
            ~is_accepted, F.struct(*get_quarantined_records(validated).columns)
        ).alias("refused"),
    )
    sinks = {"accepted": table, "refused": quarantine}
    for status, sink in sinks.items():
        sink.create_if_missing(records.select(f"{status}.*").schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for status, sink in sinks.items():
            if sink.notes.get("batch") != batch_id:
                append_rows(
                    sink,
                    batch_df.filter(F.isnotnull(status)).select(f"{status}.*"),
                    batch=batch_id,
                )

    return apply_batches(table, deduplicate_stream(records), process_batch, every)
