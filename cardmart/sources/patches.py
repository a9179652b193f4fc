"""Merge-on-read patches: keyed upserts and deletes stored alongside a table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def to_patch_rows(
    changes: DataFrame, version: int, keep_condition: Column | None
) -> DataFrame:
    """Add patch metadata to ``changes``. For each key, the highest ``version`` takes precedence."""
    is_kept = F.lit(True) if keep_condition is None else keep_condition
    return changes.withColumns(
        {"_number": F.lit(version).cast("bigint"), "_is_kept": is_kept}
    )


@dataclass(frozen=True)
class Patches:
    """A table's patch directories and the key columns used to merge them."""

    paths: list[str]
    keys: list[str]

    def row_count(self, spark: SparkSession) -> int:
        return spark.read.schema("_number long").parquet(*self.paths).count()

    def apply(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        schema = (
            StructType([*rows.schema]).add("_number", "long").add("_is_kept", "boolean")
        )
        patches = spark.read.schema(schema).parquet(*self.paths)
        return spark.sql(
            self.sql(rows.columns, "{rows}", "{patches}"), rows=rows, patches=patches
        )

    def sql(self, columns: list[str], rows: str, patches: str) -> str:
        """Build the query that merges the ``patches`` relation into the base relation ``rows``."""
        select_list = ", ".join(columns)
        keys = ", ".join(self.keys)
        return f"""
            SELECT {select_list} FROM {rows} ANTI JOIN {patches} USING ({keys})
            UNION ALL
            SELECT {select_list}
            FROM (SELECT *, max(_number) OVER (PARTITION BY {keys}) AS _latest FROM {patches})
            WHERE _number = _latest AND _is_kept
        """
