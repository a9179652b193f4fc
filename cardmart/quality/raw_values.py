"""Reports that profile raw values and show how cleaning parses them."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.cleaning.labels import (
    CARD_LABEL_NORMALIZERS,
    LABEL_NORMALIZERS,
    USER_LABEL_NORMALIZERS,
    get_default_label,
)
from cardmart.cleaning.money_fields import read_credit_limit, read_income
from cardmart.cleaning.users import MONEY_COLUMNS
from cardmart.functions.parsing import is_number
from cardmart.operators.reshape import aggregate_per_column, union_all
from cardmart.operators.screening import StrictColumns

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
DISTINCT_PRECISION = 14


def profile_columns(
    raw_df: DataFrame, table_name: str, columns: Iterable[str]
) -> DataFrame:
    """Count null, blank, padded and numeric values in each string column in a single pass."""

    def build_metrics(column: str) -> Mapping[str, Column]:
        value = F.col(column)
        blank_count = F.count_if(~value.rlike(r"(?U)\S"))
        blank_or_padded_count = F.count_if(value.rlike(r"(?sU)^(?:(?!\S)|.*+(?<=\s))"))
        # Hash the values first because the HLL sketch ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_PRECISION
        )
        return {
            "null_count": F.count_if(value.isNull()),
            "blank_count": blank_count,
            "padded_count": blank_or_padded_count - blank_count,
            "number_count": F.count_if(is_number(value)),
            "max_length": F.max(F.length(value)),
            "approx_distinct": F.hll_sketch_estimate(sketch),
        }

    return aggregate_per_column(raw_df, table_name, columns, build_metrics)


def count_strict_failures(
    inputs: Mapping[str, tuple[DataFrame, StrictColumns]],
) -> DataFrame:
    """Count the values in each table's strict columns that would cause a row to be rejected.

    ``inputs`` maps each table name to its DataFrame and the strict columns already parsed from it.
    """

    def build_metrics(
        strict_columns: StrictColumns, column: str
    ) -> Mapping[str, Column]:
        return {
            "rows_checked": F.count("*"),
            "bad_count": F.count_if(strict_columns.is_bad(column)),
            "lowest_bad_value": F.min(
                F.when(strict_columns.is_bad(column), F.col(column))
            ),
        }

    column_stats = union_all(
        aggregate_per_column(
            df,
            table_name,
            strict_columns.readers,
            partial(build_metrics, strict_columns),
        )
        for table_name, (df, strict_columns) in inputs.items()
    )
    table_passes = F.max("bad_count").over(Window.partitionBy("table_name")) == 0
    return column_stats.withColumn("table_passes", table_passes)


def label_spellings(
    raw_users: DataFrame, raw_cards: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return every spelling in the label columns with its canonical label and match status."""
    values = raw_users.unpivot(
        [], list(USER_LABEL_NORMALIZERS), "field", "raw_value"
    ).union(raw_cards.unpivot([], list(CARD_LABEL_NORMALIZERS), "field", "raw_value"))
    field = F.col("field")
    raw_value = F.col("raw_value")
    normalized = F.coalesce(
        *(
            F.when(field == name, normalize(raw_value))
            for name, normalize in LABEL_NORMALIZERS.items()
        )
    )
    spellings = values.groupBy(field, raw_value).agg(F.count("*").alias("row_count"))
    canonical_labels = aliases.select(field, "label", F.lit(True)).toDF(
        "field", "spelling", "is_label"
    )

    status = (
        F.when(raw_value.isNull(), "missing")
        .when(F.col("label").isNotNull(), "alias")
        .when(F.col("is_label"), "standard")
        .otherwise("unlisted")
    )
    return (
        spellings.withColumn("spelling", normalized)
        .join(aliases, ["field", "spelling"], "left")
        .join(canonical_labels.distinct(), ["field", "spelling"], "left")
        .select(
            field,
            raw_value,
            F.coalesce("label", "spelling", get_default_label(field)).alias("label"),
            status.alias("status"),
            "row_count",
        )
    )


def money_parse_report(raw_users: DataFrame, raw_cards: DataFrame) -> DataFrame:
    """Return every raw income, debt and credit limit with its parsed value and the rule applied."""

    def parse_columns(raw_df: DataFrame, columns: Iterable[str], parser) -> DataFrame:
        values = raw_df.unpivot("row_no", list(columns), "field", "raw_value")
        return values.withColumn("reading", parser(F.col("raw_value"))).select(
            "field",
            "row_no",
            "raw_value",
            F.col("reading.value").alias("parsed_value"),
            "reading.outcome",
        )

    incomes = parse_columns(raw_users, MONEY_COLUMNS, read_income)
    return incomes.union(parse_columns(raw_cards, ["credit_limit"], read_credit_limit))
