"""Control totals for a build, computed from the stored tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cardmart.functions.money import TOTAL_TYPE, total
from cardmart.operators.reshape import aggregate_per_column, union_all
from cardmart.schemas import SOURCE_COLUMNS
from cardmart.sources.warehouse import Warehouse

CONTROL_COLUMNS = ("amount", "net_revenue")


def compute_table_totals(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Return each table's row count, and the sum of its amount or net revenue if it has one."""

    def summarize_table(name: str) -> DataFrame:
        df = warehouse.read(name)
        decimal_cols = [
            field.name for field in df.schema if isinstance(field.dataType, DecimalType)
        ]
        control_total = next(
            (total(column) for column in decimal_cols if column in CONTROL_COLUMNS),
            None,
        )
        layer, table = name.split(".")
        return df.select(
            F.lit(layer).alias("layer"),
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(control_total).cast(TOTAL_TYPE).alias("control_total"),
        )

    return union_all(map(summarize_table, table_names))


def compute_raw_layer_totals(warehouse: Warehouse) -> DataFrame:
    """Return row, null, empty-string and character counts for every raw column."""

    def build_metrics(column: str) -> dict[str, Column]:
        return {
            "row_count": F.count("*"),
            "null_count": F.count_if(F.isnull(column)),
            "empty_count": F.count_if(F.col(column) == ""),
            "total_chars": F.coalesce(F.sum(F.length(column)), F.lit(0)),
        }

    return union_all(
        aggregate_per_column(
            warehouse.read(f"ingestion.{source}"), source, columns, build_metrics
        )
        for source, columns in SOURCE_COLUMNS.items()
    )
