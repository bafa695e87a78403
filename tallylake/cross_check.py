"""DuckDB reference SQL for cross-checking each exact query, sharing no code with the Spark implementation.

Each query's SQL is in ``<package>/sql/<query>.sql``, next to its module. Shared relations are defined in
``tallylake/sql`` and included as CTEs. The SQL expects each lake table to be registered as a view of the same name.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


@cache
def _load_sql_files(pattern: str) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_PACKAGE_DIR.glob(pattern))
    }


def names() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return list(_load_sql_files("*/sql/*.sql"))


def build_query_sql(name: str) -> str:
    """Return a query's SQL with the shared relations it depends on prepended as CTEs."""
    query_sql = _load_sql_files("*/sql/*.sql")[name]
    ctes = ",\n".join(
        f"{relation} AS (\n{sql})"
        for relation, sql in _resolve_relations(query_sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query_sql})" if ctes else query_sql


def _resolve_relations(sql: str) -> dict[str, str]:
    """Recursively resolve the shared relations referenced by ``sql`` and return them in dependency order."""
    dependencies: dict[str, str] = {}
    for relation, definition in _load_sql_files("sql/*.sql").items():
        if re.search(rf"\b(FROM|JOIN) {relation}\b", sql):
            dependencies |= _resolve_relations(definition) | {relation: definition}
    return dependencies
