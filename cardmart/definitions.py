"""Reference SQL queries that define the expected output of each job.

The queries live in each package's ``sql`` directory and run on DuckDB against the source tables.
They favor clarity over speed and share no code with the Spark jobs, which are tested against them.
"""

import functools
import re
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)\b")


@functools.cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _find_sql_files()


def load_definition(name: str) -> str:
    """Load the named reference query with its dependencies inlined."""
    return inline_dependencies(_find_sql_files()[name].read_text(encoding="utf-8"))


def inline_dependencies(sql: str) -> str:
    """Prepend a CTE for each reference query that ``sql`` depends on, directly or transitively."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in _TABLE_NAME_PATTERN.findall(query):
            if has_definition(name) and name not in dependencies:
                dependency_sql = _find_sql_files()[name].read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                dependencies[name] = dependency_sql

    collect_dependencies(sql)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{query})" for name, query in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if dependencies else sql
