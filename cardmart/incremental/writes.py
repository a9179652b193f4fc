"""Upsert and append helpers for warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.operators.joins import pruned_anti_join
from cardmart.sources.scratch import stage
from cardmart.sources.warehouse import Table

MAX_FOLDERS_PER_PART = 200
UNDATED_PARTITION = "undated"


def month_partition(timestamp: Column) -> Column:
    """Return the ``yyyy-MM`` partition value of a timestamp, or ``UNDATED_PARTITION`` if null."""
    return F.coalesce(
        F.left(timestamp.cast("date").cast("string"), F.lit(7)),
        F.lit(UNDATED_PARTITION),
    )


def get_partition_values(df: DataFrame, part: Column) -> list[str]:
    """Return the sorted, distinct values of the partition expression ``part`` in ``df``."""
    return sorted(value for (value,) in df.select(part).distinct().collect())


def upsert(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    keep: Column | None = None,
    **notes
) -> None:
    """Upsert ``changes`` on ``keys`` by rewriting the table.

    A change that does not satisfy ``keep`` deletes its key. Unlike ``Table.patch``, this is
    copy-on-write, which suits a table that is read far more often than it is updated.
    """
    upserts = changes if keep is None else changes.filter(keep)
    unchanged = table.read().join(changes.select(*keys), list(keys), "left_anti")
    table.replace_parts(unchanged.unionByName(upserts), None, table.parts(), **notes)


def append_rows(
    table: Table, rows: DataFrame, part: Column | None = None, **notes
) -> None:
    """Append rows, creating the table if needed and compacting any fragmented partitions."""
    table.create_if_missing(rows.schema)
    fragmented = [
        partition
        for partition, folder_count in table.parts().items()
        if folder_count >= MAX_FOLDERS_PER_PART
    ]
    table.replace_parts(
        table.read(fragmented).unionByName(rows), part, fragmented, **notes
    )


def append_new_rows(
    table: Table, rows: DataFrame, keys: Sequence[str], part: Column | None = None
) -> None:
    """Append rows whose keys are not in the table. Keys must be non-null, the first an integer."""
    if table.exists() and table.parts():
        rows = stage(rows)
        if rows.isEmpty():
            return
        existing = table.read(
            None if part is None else get_partition_values(rows, part)
        )
        rows = pruned_anti_join(rows, existing, keys)
        if rows.isEmpty():
            return
    append_rows(table, rows, part)
