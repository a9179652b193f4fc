"""Cleaning rules for transactions. They need no shuffle, so they suit both batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions.binding import built_once
from cardmart.functions.parsing import read_amount, read_id, read_time
from cardmart.operators.screening import StrictColumns
from cardmart.schemas import TRANSACTION_COLUMNS
from cardmart.sources.deliveries import parse_records

NOT_APPLICABLE = "N/A"
IN_STORE = "In-Store"
ONLINE = "Online"
NUM_ID_BUCKETS = 16_384

# Payment methods as spelled in the source, grouped by channel.
CHANNEL_METHODS = {
    IN_STORE: ["Swipe Transaction", "Chip Transaction", "Chip Card Transaction"],
    ONLINE: ["Online Transaction"],
}

STRICT = StrictColumns(
    {
        "id": read_id,
        "date": read_time,
        "client_id": read_id,
        "card_id": read_id,
        "amount": read_amount,
        "merchant_id": read_id,
        "mcc": read_id,
    }
)


def channel(method: Column) -> Column:
    """Map a payment method to its channel by exact match, defaulting to ``Unknown``."""
    cases = (
        F.when(method.isin(methods), name) for name, methods in CHANNEL_METHODS.items()
    )
    return F.coalesce(*cases, F.lit("Unknown"))


def city(text: Column) -> Column:
    """Trim the city. The placeholder ``ONLINE`` (case-insensitive, unpadded) becomes ``N/A``."""
    return F.when(text.rlike(r"(?i)^online\z"), NOT_APPLICABLE).otherwise(F.trim(text))


def fill_not_applicable(text: Column) -> Column:
    """Replace nulls with ``N/A``."""
    return F.coalesce(text, F.lit(NOT_APPLICABLE))


def zip_code(text: Column) -> Column:
    """Strip the ``.0`` suffix from a zip code that was exported as a float."""
    return fill_not_applicable(F.substring_index(text, ".", 1))


def is_refund() -> Column:
    """Return whether a cleaned row is a refund. Zero and null amounts are not refunds."""
    return F.coalesce(F.col("amount") < 0, F.lit(False))


def has_error() -> Column:
    """Return whether a cleaned row has an error: any value but ``N/A``, even an empty string."""
    return F.col("errors") != NOT_APPLICABLE


def read_keyed(raw: DataFrame) -> DataFrame:
    """Filter to rows with a non-null id and parse their strict columns."""
    return STRICT.read(raw.filter(F.col("id").isNotNull()))


@built_once
def cleaned_values() -> dict[str, Column]:
    """Build the expressions for the twelve cleaned columns of a row parsed by ``STRICT``."""
    exprs = {name: F.col("typed")[name] for name in STRICT.readers} | {
        "date": F.col("typed.date").cast("date"),
        "use_chip": channel(F.col("use_chip")),
        "merchant_city": city(F.col("merchant_city")),
        "merchant_state": fill_not_applicable(F.col("merchant_state")),
        "zip": zip_code(F.col("zip")),
        "errors": fill_not_applicable(F.col("errors")),
    }
    return {name: exprs[name].alias(name) for name in TRANSACTION_COLUMNS}


def clean_transactions(raw: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Cast and standardise the parseable rows that have an id. Duplicates are not removed.

    ``keep`` lists extra columns of ``raw`` to pass through, such as a message number.
    """
    return STRICT.accepted(read_keyed(raw)).select(*cleaned_values().values(), *keep)


def transaction_timestamp() -> Column:
    """Return the full timestamp of a row parsed by ``STRICT``, aliased as ``ts``."""
    return F.col("typed.date").alias("ts")


def timed_transactions(raw: DataFrame) -> DataFrame:
    """Clean the transactions, keeping the full timestamp in an extra ``ts`` column."""
    return clean_transactions(raw, keep=[transaction_timestamp()])


def rejected_transactions(
    raw: DataFrame, cleaned: DataFrame | None = None
) -> DataFrame:
    """Return the raw rows that have an id but fail validation, with a ``reason``.

    Pass the stored result of ``clean_transactions(raw)`` as ``cleaned`` to avoid reparsing every
    value. Row counts are then compared per id hash bucket, and only mismatched buckets are parsed.
    """
    if cleaned is not None:
        bucket = _id_bucket(read_id(F.col("id")))
        raw_counts = (
            raw.filter(F.col("id").isNotNull()).groupBy(bucket.alias("_bucket")).count()
        )
        mismatched_buckets = raw_counts.subtract(
            cleaned.groupBy(_id_bucket(F.col("id"))).count()
        )
        raw = raw.join(
            F.broadcast(mismatched_buckets), bucket == F.col("_bucket"), "left_semi"
        )
    return STRICT.rejected(read_keyed(raw))


def _id_bucket(id: Column) -> Column:
    return F.pmod(F.hash(id), F.lit(NUM_ID_BUCKETS))


def validate_delivery(lines: DataFrame) -> DataFrame:
    """Parse and clean the records of a delivery, tagging each with a validation ``outcome``.

    The outcome is ``malformed``, ``missing_id``, ``unreadable`` or ``accepted``. ``reason`` also
    names the columns that failed to parse. The cleaned columns are only valid for accepted records.
    """
    record_error = F.when(~F.col("well_formed"), "malformed").when(
        F.col("id").isNull(), "missing_id"
    )
    return STRICT.read(parse_records(lines)).select(
        "file_name",
        "line_no",
        "line",
        record_error.when(STRICT.is_rejected(), "unreadable")
        .otherwise("accepted")
        .alias("outcome"),
        record_error.otherwise(STRICT.reason()).alias("reason"),
        *cleaned_values().values(),
        transaction_timestamp(),
    )


def get_accepted_records(validated: DataFrame) -> DataFrame:
    """Return a validated delivery's accepted records, cleaned, with source file and line number."""
    accepted = validated.filter(F.col("outcome") == "accepted")
    return accepted.select(*TRANSACTION_COLUMNS, "ts", "file_name", "line_no")


def get_quarantined_records(validated: DataFrame) -> DataFrame:
    """Return a validated delivery's rejected records as raw lines, with a ``reason``."""
    rejected = validated.filter(F.col("outcome") != "accepted")
    return rejected.select("file_name", "line_no", "line", "outcome", "reason")
