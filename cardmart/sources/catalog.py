"""Register warehouse tables as SQL views."""

from cardmart.sources.warehouse import Table, Warehouse


def register_views(warehouse: Warehouse) -> None:
    """Create a schema for each layer and a view over each table's files in the session catalog.

    ``SELECT * FROM marts.finance_monthly`` then works in any tool that shares the catalog. Each
    view is pinned to the current table version until this function is called again.
    """
    for name in warehouse.table_names():
        if (table := warehouse.table(name)).exists():
            layer = name.partition(".")[0]
            location = str(warehouse.folder / layer).replace("'", "\\'")
            warehouse.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION '{location}'"
            )
            warehouse.spark.sql(
                f"CREATE OR REPLACE VIEW {name} AS {_build_view_query(table)}"
            )


def _build_view_query(table: Table) -> str:
    column_types = dict(table.read().dtypes)
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in column_types.items()
    )
    base_query = _scan(table.paths()) or f"SELECT {null_columns} WHERE false"
    if patches := table.patches():
        return patches.sql(
            list(column_types), f"({base_query})", f"({_scan(patches.paths)})"
        )
    return base_query


def _scan(paths: list[str]) -> str:
    escaped_paths = (path.replace("`", "``") for path in paths)
    return " UNION ALL ".join(
        f"SELECT * FROM parquet.`{path}`" for path in escaped_paths
    )
