"""Reference implementations of the queries in DuckDB SQL, which the tests compare against.

A SQL file can reference any other by name, and ``$space`` expands to all whitespace characters.
The statements use the values of ``EXAMPLE_POLICY``.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

from rollcall.functions.text import WHITE_SPACE

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build a self-contained statement for a query, over views named after the input tables."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(query: str) -> str:
    """Prepend the SQL files that a SELECT depends on as CTEs, in topological order."""
    dependencies: dict[str, list[str]] = {}
    pending = _find_sql_dependencies(query)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = _find_sql_dependencies(_read_sql(name))
            pending += dependencies[name]
    ctes = (
        f"{name} AS (\n{_read_sql(name)})"
        for name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\n{query}"


def _read_sql(name: str) -> str:
    return (
        _SQL_FILES[name]
        .read_text(encoding="utf-8")
        .replace("$space", f"'{WHITE_SPACE}'")
    )


def _find_sql_dependencies(sql: str) -> list[str]:
    return [
        name for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql) if name in _SQL_FILES
    ]
