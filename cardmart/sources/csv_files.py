"""Lossless, parallel loading of CSV files whose values may contain line breaks.

Spark's ``multiLine`` mode reads each file in a single task, and the payment history may arrive as
one file, so files are split by line instead. Nearly every line is a complete record and is parsed
directly. The remaining irregular lines are numbered and reassembled into records by quote parity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.csv_fields import unquote_field, is_well_formed, split_fields
from cardmart.operators.evaluation import with_columns_once
from cardmart.operators.ordering import (
    add_row_numbers,
    add_row_numbers_by_run,
    add_running_columns,
)
from cardmart.sources.scratch import stage

LINE_BUCKETS = 4096


class MalformedRecordError(ValueError):
    """Raised when a record has the wrong field count, invalid quoting or invalid UTF-8."""


def read_raw_csv(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    numbered: bool = False,
) -> DataFrame:
    """Read UTF-8 CSV files with headers into the given string ``columns``, matched by position.

    An unquoted empty field is null and a quoted one is an empty string; whitespace and case are
    preserved. With ``numbered``, a leading ``row_no`` column numbers the records by file name and
    position. Both LF and CRLF line endings are supported. Values may be any length.

    Raises:
        MalformedRecordError: Identifies the first malformed record, before any row is returned.
    """
    lines = _scan_lines(spark, paths, len(columns))
    irregular_lines = _find_irregular_lines(lines)
    _validate_multiline_records(irregular_lines, len(columns))
    misclassified = _find_misclassified_lines(irregular_lines)
    has_misclassified = not misclassified.isEmpty()

    if numbered or has_misclassified:
        regular_lines = _with_line_numbers(stage(lines)).filter("is_ordinary")
    else:
        regular_lines = _filter_regular_lines(lines, irregular_lines)
    if has_misclassified:
        irregular_lines = irregular_lines.union(
            regular_lines.join(misclassified, ["file", "line_no"]).select(
                *irregular_lines.columns
            )
        )
        regular_lines = regular_lines.join(
            misclassified, ["file", "line_no"], "left_anti"
        )
        _validate_multiline_records(irregular_lines, len(columns))

    record_columns = ["file", "line_no", "text"] if numbered else ["text"]
    records = regular_lines.select(*record_columns).union(
        _join_pieces(irregular_lines, len(columns)).select(*record_columns)
    )
    if not numbered:
        return add_parsed_fields(records, F.col("text"), columns).select(*columns)
    records = add_row_numbers(records, "row_no", ["file", "line_no"])
    return add_parsed_fields(records, F.col("text"), columns).select("row_no", *columns)


def add_parsed_fields(
    df: DataFrame, record: Column, columns: Sequence[str]
) -> DataFrame:
    """Add the fields of a well-formed ``record`` as ``columns``; a null record yields nulls."""
    split_df = with_columns_once(df, {"_fields": split_fields(record)})
    values = {
        name: unquote_field(F.get("_fields", index))
        for index, name in enumerate(columns)
    }
    return split_df.withColumns(values).drop("_fields")


def _scan_lines(
    spark: SparkSession, paths: Sequence[str], num_fields: int
) -> DataFrame:
    """Read each line with its scan position and whether it looks like a complete data record."""
    text = F.col("value")
    return spark.read.text(list(paths), lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("index"),
        text.alias("text"),
        # Requiring a digit marks a typical header as irregular without needing line numbers.
        (text.rlike("[0-9]") & _is_valid_record(text, num_fields)).alias("is_ordinary"),
    )


def _is_valid_record(text: Column, num_fields: int) -> Column:
    return F.is_valid_utf8(text) & is_well_formed(text, num_fields)


def _with_line_numbers(staged_df: DataFrame) -> DataFrame:
    return add_row_numbers_by_run(staged_df, "line_no", "split", "index", keys=["file"])


def _find_irregular_lines(lines: DataFrame) -> DataFrame:
    """Return the irregular lines with their ``line_no``, ``record`` ID and open-quote flags.

    The first and last regular line of each split are also included, with null text. These
    boundaries are enough to compute the line numbers.
    """
    irregular_line = F.when(~F.col("is_ordinary"), F.struct("index", "text")).alias(
        "line"
    )
    sparse_lines = (
        lines.groupBy("file", "split", irregular_line)
        .agg(F.array_distinct(F.array(F.min("index"), F.max("index"))).alias("ends"))
        .select("file", "split", F.explode("ends").alias("index"), "line.text")
    )
    # A line with an odd number of quotes either opens or closes a multiline record.
    quote_parity = F.coalesce(F.regexp_count("text", F.lit('"')) % 2, F.lit(0))
    parity_df = add_running_columns(
        _with_line_numbers(stage(sparse_lines)),
        ["file"],
        ["line_no"],
        {"flips": quote_parity},
    )
    starts_open = (F.col("flips") - quote_parity) % 2 == 1
    ends_open = F.col("flips") % 2 == 1
    record_id = F.when(starts_open | ends_open, -F.ceil(F.col("flips") / 2)).otherwise(
        F.col("line_no")
    )
    new_columns = {
        "record": record_id,
        "starts_open": starts_open,
        "ends_open": ends_open,
    }
    return stage(
        parity_df.withColumns(new_columns).select(
            "file", "line_no", *new_columns, "text"
        )
    )


def _filter_regular_lines(lines: DataFrame, irregular_lines: DataFrame) -> DataFrame:
    """Return the regular lines, skipping revalidation for most of them.

    Classification depends only on the text, so a line needs rechecking only if it hashes to the
    same bucket as one of the ``irregular_lines``.
    """
    bucket_expr = f"pmod(hash(text), {LINE_BUCKETS})"
    irregular_buckets = (
        irregular_lines.filter("text IS NOT NULL")
        .selectExpr(bucket_expr)
        .distinct()
        .collect()
    )
    if not irregular_buckets:
        return lines
    needs_recheck = F.expr(
        f"{bucket_expr} IN ({', '.join(str(bucket) for bucket, in irregular_buckets)})"
    )
    return lines.filter(F.when(needs_recheck, F.col("is_ordinary")).otherwise(True))


def _validate_multiline_records(irregular_lines: DataFrame, num_fields: int) -> None:
    """Validate multiline records line by line, before they are reassembled.

    An unmatched quote can make a record span the whole file, which must not be sent to one task.
    """
    quotes = (
        F.when(F.col(flag), '"').otherwise("") for flag in ("starts_open", "ends_open")
    )
    balanced_text = F.concat(next(quotes), "text", next(quotes))
    spans = (
        irregular_lines.filter("record < 0 AND text IS NOT NULL")
        .groupBy("file", "record")
        .agg(
            F.min("line_no").alias("line_no"),
            F.bool_and("ends_open").alias("is_unclosed"),
            F.bool_and(is_well_formed(balanced_text)).alias("is_quoted_well"),
            (F.sum(F.size(split_fields(balanced_text)) - 1) + 1).alias("fields"),
        )
    )
    _raise_on_malformed(
        spans.filter(f"is_unclosed OR NOT is_quoted_well OR fields != {num_fields}")
    )


def _find_misclassified_lines(irregular_lines: DataFrame) -> DataFrame:
    """Return lines classified as regular that are actually headers or inside a quoted value."""
    spans = irregular_lines.groupBy("file", "record").agg(
        F.min("line_no").alias("line_no"), F.max("line_no").alias("last_line")
    )
    is_multiline = F.col("record") < 0
    spanned_lines = spans.filter(is_multiline | (F.col("line_no") == 1)).select(
        "file",
        "record",
        F.explode(F.sequence("line_no", "last_line")).alias("line_no"),
        is_multiline.alias("starts_open"),
        is_multiline.alias("ends_open"),
    )
    return spanned_lines.join(
        irregular_lines.filter(F.col("text").isNotNull()),
        ["file", "line_no"],
        "left_anti",
    )


def _join_pieces(irregular_lines: DataFrame, num_fields: int) -> DataFrame:
    """Reassemble irregular lines into records, validate them and drop the headers."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))
    records = (
        irregular_lines.filter(F.col("text").isNotNull())
        .groupBy("file", "record")
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines["text"], "\n").alias("text"),
        )
    )
    is_header = F.col("line_no") == 1
    # Only single-line headers skip validation: with CR-only line endings, the header would be the
    # whole file.
    is_single_line_header = is_header & ~F.col("text").rlike(r"\n|\r(?!\z)")
    _raise_on_malformed(
        records.filter(
            ~is_single_line_header & ~_is_valid_record(F.col("text"), num_fields)
        )
    )
    return records.filter(~is_header)


def _raise_on_malformed(malformed: DataFrame) -> None:
    if first := malformed.select("file", "line_no").orderBy("file", "line_no").first():
        raise MalformedRecordError(
            f"Malformed record at line {first.line_no} of {first.file}"
        )
