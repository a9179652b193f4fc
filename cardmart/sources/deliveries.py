"""Parsing of delivered transaction files, stored as one row per CSV record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.csv_fields import is_well_formed
from cardmart.schemas import TRANSACTION_COLUMNS
from cardmart.sources.csv_files import add_parsed_fields


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each non-header record into the twelve raw transaction columns.

    Malformed records are retained with their ``line``, ``well_formed`` set to false and all twelve
    columns null. No shuffle is needed, so this works on both batch and streaming DataFrames.
    """
    records = lines.filter(F.col("line_no") != 1).withColumn(
        "well_formed", is_well_formed(F.col("line"), len(TRANSACTION_COLUMNS))
    )
    return add_parsed_fields(
        records, F.when(F.col("well_formed"), F.col("line")), TRANSACTION_COLUMNS
    )
